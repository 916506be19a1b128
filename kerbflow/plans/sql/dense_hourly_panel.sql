-- uses: scored
WITH busy AS (
    FROM scored WHERE junction_name <> 'No Junction' AND created_at IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY junction_name) >= 500
), observed AS (
    SELECT junction_name, date_trunc('hour', local_time) AS hour_start, count(*) AS violations,
        avg((vehicle_weight >= 2)::INT) AS heavy_pct, avg(vehicle_weight) AS avg_weight,
        arg_min(latitude, row_id) AS lat, arg_min(longitude, row_id) AS lon
    FROM busy
    GROUP BY ALL
), spine AS (
    SELECT junction_name,
        unnest((SELECT range(min(local_time)::DATE, max(local_time)::DATE + 1, INTERVAL 1 HOUR) FROM busy))
            AS hour_start
    FROM (SELECT DISTINCT junction_name FROM busy)
)
SELECT junction_name, hour_start::DATE AS local_date, hour(hour_start)::INT AS local_hour,
    coalesce(violations, 0) AS violations,
    coalesce(last_value(COLUMNS('^(heavy_pct|avg_weight|lat|lon)$') IGNORE NULLS) OVER earlier,
        first_value(COLUMNS('^(heavy_pct|avg_weight|lat|lon)$') IGNORE NULLS) OVER later) AS "\1"
FROM spine LEFT JOIN observed USING (junction_name, hour_start)
WINDOW earlier AS (PARTITION BY junction_name ORDER BY hour_start),
    later AS (PARTITION BY junction_name ORDER BY hour_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
