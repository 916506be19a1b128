-- uses: records
SELECT junction_name, date_trunc('hour', created_at) AS hour_start, count(*) AS violations,
    count(*) / max(count(*)) OVER (PARTITION BY junction_name) AS load
FROM records
WHERE junction_name <> 'No Junction' AND created_at IS NOT NULL
GROUP BY junction_name, hour_start
