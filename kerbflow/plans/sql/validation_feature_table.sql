-- uses: dated_tickets
WITH texts AS (
    SELECT row_id, is_mature, unnest(range(5)) AS category,
        unnest([coalesce(x, '__NA__') FOR x IN [police_station, vehicle_type,
            coalesce(array_to_string(offence_codes, ','), ''), center_code, junction_name]]) AS text
    FROM dated_tickets
), dictionary AS (
    SELECT category, text, row_number() OVER (PARTITION BY category ORDER BY text) - 1 AS code
    FROM texts WHERE is_mature GROUP BY category, text
), encoded AS (
    SELECT row_id, list(coalesce(code, 0) ORDER BY category) AS codes
    FROM texts LEFT JOIN dictionary USING (category, text) GROUP BY row_id
), labelled AS (
    SELECT *, CASE WHEN is_mature THEN validated::INT END AS label FROM dated_tickets JOIN encoded USING (row_id)
)
SELECT row_id, is_mature, validated, codes[1] AS station_enc, codes[2] AS vehicle_enc, codes[3] AS offence_enc,
    codes[4] AS center_enc, codes[5] AS junction_enc, coalesce(latitude, 0) AS latitude,
    coalesce(longitude, 0) AS longitude, coalesce(hour_ist, 0) AS hour_ist,
    coalesce(weekday_num, 0) AS weekday_num, coalesce(weekend, 0) AS weekend,
    len(violation_types)::INT AS violation_richness,
    if(police_station IS NULL OR count(label) OVER alike = 0, avg(label) OVER (),
        (sum(label) OVER alike + 20 * avg(label) OVER ()) / (count(label) OVER alike + 20)) AS station_hour_te
FROM labelled
WINDOW alike AS (PARTITION BY police_station, coalesce(hour_ist, 0))
