-- uses: hourly_junction_load
SELECT junction_name, hour_start,
    list(load) OVER (PARTITION BY junction_name ORDER BY hour_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
        AS history,
    load AS target
FROM hourly_junction_load
QUALIFY len(history) = 8
