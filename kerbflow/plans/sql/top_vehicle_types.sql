-- uses: records
SELECT vehicle_type, (row_number() OVER (ORDER BY count(*) DESC, vehicle_type))::INT AS position,
    count(*) AS violations
FROM records
GROUP BY vehicle_type
QUALIFY position <= 10
