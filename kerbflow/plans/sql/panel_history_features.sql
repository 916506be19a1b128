-- uses: dense_hourly_panel
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY junction_name ORDER BY local_date, local_hour) AS step
    FROM dense_hourly_panel
), weighted AS (
    SELECT junction_name, step, 0::DOUBLE AS total, 0::DOUBLE AS weight FROM numbered WHERE step = 1
    UNION ALL
    SELECT junction_name, step + 1, total * 5 / 7 + violations, weight * 5 / 7 + 1
    FROM weighted JOIN numbered USING (junction_name, step)
)
SELECT junction_name, local_date, local_hour, violations,
    lag(violations, 1, 0) OVER w AS lag1, lag(violations, 2, 0) OVER w AS lag2,
    lag(violations, 24, 0) OVER w AS lag24, lag(violations, 48, 0) OVER w AS lag48,
    lag(violations, 168, 0) OVER w AS lag168,
    coalesce(avg(violations) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS roll3,
    coalesce(avg(violations) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS roll6,
    coalesce(avg(violations) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS roll24,
    coalesce(avg(violations) OVER (w ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING), 0) AS roll48,
    coalesce(stddev_samp(violations) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS roll_std6,
    if(weight > 0 AND total / weight >= 1e-9, total / weight, 0) AS ewm6,
    coalesce(avg(violations) OVER (w ROWS BETWEEN 671 PRECEDING AND 168 PRECEDING), 0) AS lag168_roll3
FROM numbered JOIN weighted USING (junction_name, step)
WINDOW w AS (PARTITION BY junction_name ORDER BY step)
