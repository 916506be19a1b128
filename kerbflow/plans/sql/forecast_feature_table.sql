-- uses: seasonal_hours
WITH previous AS (
    SELECT junction_name, local_date, local_hour,
        (local_date - min(local_date) OVER ())::INT AS days_since_start,
        dense_rank() OVER (ORDER BY junction_name) - 1 AS junction_id,
        lag(heavy_pct) OVER w AS prev_heavy_pct, lag(avg_weight) OVER w AS prev_avg_weight
    FROM dense_hourly_panel
    WINDOW w AS (PARTITION BY junction_name ORDER BY local_date, local_hour)
), centroids AS (
    SELECT junction_name, favg(latitude) AS lat, favg(longitude) AS lon
    FROM scored
    WHERE local_time::DATE <= (SELECT max(local_date) FROM seasonal_hours WHERE split = 'train')
    GROUP BY junction_name
)
SELECT junction_name, local_date, local_hour, split, violations, (isodow(local_date) - 1)::INT AS weekday,
    month(local_date)::INT AS month, day(local_date)::INT AS day_of_month,
    (isodow(local_date) > 5)::INT AS weekend, days_since_start,
    (local_hour BETWEEN 8 AND 10 OR local_hour BETWEEN 17 AND 20)::INT AS peak_hour,
    (sin(2 * pi() * local_hour / 24) * 1e9)::BIGINT / 1e9 AS hour_sin,
    (cos(2 * pi() * local_hour / 24) * 1e9)::BIGINT / 1e9 AS hour_cos,
    junction_id, prev_heavy_pct, prev_avg_weight, coalesce(lat, 0) AS lat, coalesce(lon, 0) AS lon,
    junc_hour_mean, junc_dow_mean, lag1, lag2, lag24, lag48, lag168, roll3, roll6, roll24, roll48, roll_std6,
    ewm6, lag168_roll3
FROM seasonal_hours
    JOIN previous USING (junction_name, local_date, local_hour)
    LEFT JOIN centroids USING (junction_name)
