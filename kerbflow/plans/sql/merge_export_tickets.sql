-- uses: read_export_files
WITH starting AS (
    FROM violations WHERE ticket_id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY ticket_id)
), changes AS (
    FROM read_export_files WHERE status = 'ok' AND ticket_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY ticket_id)
)
SELECT ticket_id,
    CASE WHEN line_id IS NULL THEN 'kept' WHEN row_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    row_id, line_id,
    if(line_id IS NULL, s.created_datetime, c.created_datetime) AS created_datetime,
    if(line_id IS NULL, s.junction_name, c.junction_name) AS junction_name,
    if(line_id IS NULL, s.vehicle_type, c.vehicle_type) AS vehicle_type,
    if(line_id IS NULL, s.data_sent_to_scita, c.data_sent_to_scita) AS data_sent_to_scita
FROM starting s FULL JOIN changes c USING (ticket_id)
