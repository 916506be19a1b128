-- uses: scored
WITH span AS (
    SELECT (min(cis) * 1e4)::BIGINT AS low, (max(cis) * 1e4)::BIGINT AS high FROM scored HAVING count(*) > 0
), bins AS (
    SELECT bin::INT AS bin, (low * 60 + (bin - 1) * (high - low)) / 6e5 AS lower_edge,
        (low * 60 + bin * (high - low)) / 6e5 AS upper_edge
    FROM (SELECT *, unnest(range(1, 61)) AS bin FROM span)
)
SELECT bin, lower_edge, upper_edge, count(cis) AS records
FROM bins LEFT JOIN scored ON cis >= lower_edge AND (cis < upper_edge OR bin = 60)
GROUP BY ALL
