-- uses: stream_junction_stress
SELECT tier, count(junction_name) AS junctions, coalesce(sum(total_violations), 0)::BIGINT AS violations
FROM (SELECT unnest(['Low', 'Medium', 'High', 'Critical']) AS tier) LEFT JOIN stream_junction_stress USING (tier)
GROUP BY tier
