-- uses: junction_roi_report
SELECT count(*) AS junctions, coalesce(sum(r.expected_revenue), 0)::BIGINT AS expected_revenue,
    coalesce(sum(r.congestion_saving), 0)::BIGINT AS congestion_saving,
    coalesce(sum(r.patrol_cost), 0)::BIGINT AS patrol_cost,
    (SELECT least(greatest(avg(validated::INT), 0.3), 0.9) FROM records HAVING count(*) > 0) AS collection_rate,
    (coalesce(sum(r.total_benefit), 0) / greatest(sum(r.patrol_cost), 1) * 10)::BIGINT / 10 AS overall_roi
FROM junction_roi_report r
