SELECT DISTINCT ticket_id, created_datetime, junction_name, vehicle_type, violation_type, data_sent_to_scita
FROM violations
WHERE ticket_id IS NOT NULL
