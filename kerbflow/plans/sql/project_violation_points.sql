-- uses: projected_points
SELECT row_id, easting, northing FROM projected_points WHERE row_id IS NOT NULL
