-- uses: scored
SELECT filter_id, count(cis) AS records, avg(cis::DECIMAL(18, 4)) AS avg_cis
FROM saved_filters LEFT JOIN scored
    ON (coalesce(len(vehicle_types), 0) = 0 OR list_contains(vehicle_types, vehicle_type))
    AND hour_ist BETWEEN coalesce(hour_from, 0) AND coalesce(hour_to, 23)
    AND CASE day_type WHEN 'Weekday' THEN weekend = 0 WHEN 'Weekend' THEN weekend = 1 ELSE true END
GROUP BY filter_id
