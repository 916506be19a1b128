-- uses: seasonal_hours
SELECT
    CASE
        WHEN violations = 0 THEN 'zero' WHEN violations <= 2 THEN '1-2' WHEN violations <= 5 THEN '3-5'
        WHEN violations <= 10 THEN '6-10' ELSE '11+'
    END AS bucket,
    count(*) AS test_rows, avg(abs(junc_hour_mean - violations)) AS mae
FROM seasonal_hours
WHERE split = 'test'
GROUP BY bucket
