-- uses: dense_hourly_panel
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY local_date ORDER BY violations) AS place FROM dense_hourly_panel
)
SELECT junction_name, local_date, local_hour, violations,
    avg(place) OVER (PARTITION BY local_date, violations) / count(*) OVER (PARTITION BY local_date) AS count_rank
FROM placed
QUALIFY max(violations) OVER (PARTITION BY junction_name ORDER BY local_date, local_hour ROWS 24 PRECEDING) > 0
