-- uses: records
SELECT row_id, junction_name, vehicle_type, violation_types, offence_codes, created_at, latitude, longitude,
    validated
FROM records
