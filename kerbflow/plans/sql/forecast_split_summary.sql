-- uses: seasonal_hours
SELECT split, count(*) AS panel_rows, count(DISTINCT junction_name) AS junctions, min(local_date) AS first_date,
    max(local_date) AS last_date, avg(violations) AS mean_violations, max(violations) AS max_violations
FROM seasonal_hours
GROUP BY split
