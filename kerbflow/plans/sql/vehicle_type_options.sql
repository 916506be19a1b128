-- uses: records
SELECT vehicle_type, (row_number() OVER (ORDER BY vehicle_type))::INT AS position, position <= 6 AS is_default
FROM records
GROUP BY vehicle_type
