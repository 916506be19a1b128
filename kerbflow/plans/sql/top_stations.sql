-- uses: scored
SELECT police_station, (row_number() OVER (ORDER BY count(*) DESC, police_station))::INT AS position,
    count(*) AS violations, avg(cis::DECIMAL(18, 4)) AS avg_cis
FROM scored
WHERE police_station IS NOT NULL
GROUP BY police_station
QUALIFY position <= 10
