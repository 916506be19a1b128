-- uses: projected_points
WITH unnamed AS (
    FROM projected_points WHERE junction_name = 'No Junction'
), nearest AS (
    SELECT r.row_id, j.junction_name AS nearest_junction,
        sqrt((r.easting - j.easting) ^ 2 + (r.northing - j.northing) ^ 2) AS metres
    FROM unnamed r JOIN projected_points j ON j.row_id IS NULL AND abs(r.easting - j.easting) <= 200
    WHERE metres <= 200
    QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY metres, j.junction_name) = 1
)
SELECT row_id, nearest_junction, (metres * 10)::BIGINT / 10 AS distance_m
FROM unnamed LEFT JOIN nearest USING (row_id)
