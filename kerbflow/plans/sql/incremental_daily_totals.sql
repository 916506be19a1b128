-- uses: scored
SELECT junction_name, local_time::DATE AS local_date, count(*) AS violations,
    count(*) FILTER (validated) AS validated_count, sum(fine_amount)::BIGINT AS fine_total,
    sum(raw_impact) AS raw_impact
FROM scored
WHERE created_at IS NOT NULL
GROUP BY ALL
