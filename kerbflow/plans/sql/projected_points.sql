-- uses: junction_profiles
-- Records have a row_id and junction centroids have none.
WITH points AS (
    SELECT row_id, junction_name, latitude AS lat, longitude AS lon FROM records
    UNION ALL
    SELECT NULL, junction_name, lat, lon FROM junction_profiles
), conformal AS (
    SELECT *, 1 / (2 * 298.257223563 - 1) AS n, 2 * sqrt(n) / (1 + n) AS e,
        CASE WHEN lat BETWEEN 0 AND 84 AND lon BETWEEN 69 AND 81 THEN sin(radians(lat)) END AS s,
        sinh(atanh(s) - e * atanh(e * s)) AS t
    FROM points
), angles AS (
    SELECT *, atan2(t, cos(radians(lon - 75))) AS xi, atanh(sin(radians(lon - 75)) / sqrt(1 + t * t)) AS eta,
        0.9996 * 6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
        n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 AS a1, 13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 AS a2, 61 * n ^ 3 / 240 AS a3
    FROM conformal
)
SELECT row_id, junction_name,
    500000 + radius * (eta + a1 * cos(2 * xi) * sinh(2 * eta) + a2 * cos(4 * xi) * sinh(4 * eta)
        + a3 * cos(6 * xi) * sinh(6 * eta)) AS easting,
    radius * (xi + a1 * sin(2 * xi) * cosh(2 * eta) + a2 * sin(4 * xi) * cosh(4 * eta)
        + a3 * sin(6 * xi) * cosh(6 * eta)) AS northing
FROM angles
