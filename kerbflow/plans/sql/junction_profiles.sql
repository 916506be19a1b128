-- uses: scored
WITH home AS (
    SELECT junction_name, police_station FROM scored WHERE police_station IS NOT NULL
    GROUP BY junction_name, police_station
    QUALIFY row_number() OVER (PARTITION BY junction_name ORDER BY count(*) DESC, police_station) = 1
)
SELECT junction_name, count(*) AS violation_count, avg(cis::DECIMAL(18, 4)) AS cis_mean, favg(latitude) AS lat,
    favg(longitude) AS lon, max(created_at) AS latest_at, avg(validated::INT) AS validated_pct,
    home.police_station
FROM scored LEFT JOIN home USING (junction_name)
WHERE junction_name <> 'No Junction'
GROUP BY ALL
