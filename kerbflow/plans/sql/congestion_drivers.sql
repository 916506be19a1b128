-- uses: scored
SELECT row_id,
    CASE
        WHEN weekend = 1 THEN 'weekend_pattern'
        WHEN near_junction = 1 AND peak_hour = 0 THEN 'junction_proximity'
        WHEN vehicle_weight >= 2 AND near_junction = 0 THEN 'heavy_vehicle'
        WHEN vehicle_weight >= 2 AND near_junction = 1 THEN 'heavy_vehicle + junction'
        WHEN peak_hour = 1 AND near_junction = 0 THEN 'peak_hour'
        WHEN peak_hour = 1 AND near_junction = 1 THEN 'peak_hour + junction'
        ELSE 'time_of_day'
    END AS driver,
    cis
FROM scored
WHERE created_at IS NOT NULL
