-- uses: rank_junction_priorities
WITH money AS (
    SELECT junction_name, count(*) AS violation_count, sum(fine_amount)::BIGINT AS total_fine_pot,
        (total_fine_pot * (SELECT least(greatest(avg(validated::INT), 0.3), 0.9) FROM records))::BIGINT
            AS expected_revenue,
        144 * count(*) AS congestion_saving, ceil(count(*) / 50)::BIGINT AS patrol_visits,
        375 * patrol_visits AS patrol_cost
    FROM scored
    WHERE junction_name <> 'No Junction'
    GROUP BY junction_name
)
SELECT money.*, expected_revenue + congestion_saving AS total_benefit,
    (total_benefit / (patrol_cost + 1) * 100)::BIGINT / 100 AS roi_ratio,
    ((roi_ratio - 1) * 100 * 10)::BIGINT / 10 AS roi_pct, priority_rank, priority_score,
    row_number() OVER (ORDER BY roi_ratio DESC, junction_name) AS roi_rank
FROM money JOIN rank_junction_priorities USING (junction_name)
