-- uses: projected_points, smoothed_junction_stress
WITH sites AS (
    SELECT junction_name, easting, northing, (coalesce(stress, 0) * 1e4)::BIGINT AS level
    FROM projected_points LEFT JOIN smoothed_junction_stress USING (junction_name)
    WHERE row_id IS NULL
), pairs AS (
    SELECT a.junction_name AS source, b.junction_name AS target,
        sqrt((a.easting - b.easting) ^ 2 + (a.northing - b.northing) ^ 2) AS metres
    FROM sites a JOIN sites b ON a.junction_name <> b.junction_name AND a.level >= b.level
)
SELECT source, target, (metres * 10)::BIGINT / 10 AS distance_m, (1 / (metres + 1) * 1e6)::BIGINT / 1e6 AS weight
FROM pairs
WHERE metres <= 600
