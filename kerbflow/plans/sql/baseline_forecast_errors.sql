-- uses: seasonal_hours
WITH predictions AS (
    SELECT violations, junc_hour_mean AS seasonal_mean,
        (SELECT avg(violations) FROM seasonal_hours WHERE split = 'train') AS train_mean,
        lag1::DOUBLE AS last_hour, roll24 AS rolling_24h
    FROM seasonal_hours
    WHERE split = 'test'
), errors AS (
    SELECT predictor, count(*) AS test_rows, avg(abs(guess - violations)) AS mae,
        sqrt(avg((guess - violations) ^ 2)) AS rmse,
        1 - avg((guess - violations) ^ 2) / nullif(var_pop(violations), 0) AS r2
    FROM predictions UNPIVOT (guess FOR predictor IN (seasonal_mean, train_mean, last_hour, rolling_24h))
    GROUP BY predictor
)
SELECT *,
    if(predictor = 'seasonal_mean', 0,
        100 * (mae - (SELECT mae FROM errors WHERE predictor = 'seasonal_mean')) / nullif(mae, 0))
        AS seasonal_gain_pct
FROM errors
