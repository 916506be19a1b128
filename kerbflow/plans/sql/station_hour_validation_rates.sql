-- uses: dated_tickets
WITH periods AS (
    SELECT *, CASE month WHEN 4 THEN 'pending' WHEN 3 THEN 'holdout' ELSE 'fit' END AS period,
        CASE WHEN period = 'fit' THEN validated::INT END AS label
    FROM dated_tickets
)
SELECT row_id, period, validated,
    if(police_station IS NULL OR count(label) OVER alike = 0, avg(label) OVER (),
        (sum(label) OVER alike + 20 * avg(label) OVER ()) / (count(label) OVER alike + 20)) AS rate
FROM periods
WINDOW alike AS (PARTITION BY police_station, coalesce(hour_ist, 0))
