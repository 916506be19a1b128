-- uses: hourly_junction_load
SELECT junction_name,
    least(list_reduce(list(load ORDER BY hour_start), lambda level, x: 0.3 * x + 0.7 * level), 1) AS stress,
    avg(load) AS historical_mean_stress, max(load) AS historical_peak_stress,
    sum(violations)::BIGINT AS total_violations, count(*) AS data_hours
FROM hourly_junction_load
GROUP BY junction_name
