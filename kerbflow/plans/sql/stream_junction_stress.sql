-- uses: smoothed_junction_stress
SELECT junction_name, stress,
    ['Low', 'Medium', 'High', 'Critical'][greatest(ceil((stress * 1e4)::BIGINT / 2500), 1)::INT] AS tier,
    total_violations, data_hours, max(violations) AS peak_count, max(hour_start) AS last_hour
FROM smoothed_junction_stress JOIN hourly_junction_load USING (junction_name)
GROUP BY ALL
