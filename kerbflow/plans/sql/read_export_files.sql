WITH lines AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
        if(is_header, regexp_replace(line, '^\x{FEFF}', ''), line) || ',' AS text
    FROM export_lines
), split AS (
    SELECT *, CASE WHEN regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(x[1] = '"', replace(x[2:-2], '""', '"'), x)
        FOR x IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM lines
), judged AS (
    SELECT b.line_id, file_name, b.fields, h.fields AS header,
        ['ticket_id', 'created_datetime', 'latitude', 'longitude', 'junction_name', 'vehicle_type',
         'violation_type', 'offence_code', 'police_station', 'center_code', 'data_sent_to_scita', 'hour_ist',
         'weekday_num', 'month', 'day_of_week', 'weekend', 'peak_hour'] AS required,
        CASE
            WHEN list_sort([x FOR x IN h.fields IF x IN required]) IS DISTINCT FROM list_sort(required)
                THEN 'bad_header'
            WHEN len(b.fields) IS DISTINCT FROM len(h.fields)
                OR list_prepend(regexp_replace(b.fields[1], '^\x{FEFF}', ''), b.fields[2:]) = h.fields
                THEN 'bad_line'
            ELSE 'ok'
        END AS status
    FROM split b JOIN split h USING (file_name)
    WHERE h.is_header AND NOT b.is_header
), bound AS (
    SELECT *, if(status = 'ok', [nullif(fields[list_position(header, x)], '') FOR x IN required], NULL) AS text
    FROM judged
), typed AS (
    SELECT *,
        [if(regexp_full_match(x, '-?\d+(\.0)?'), split_part(x, '.', 1), NULL) FOR x IN text] AS whole,
        [if(regexp_full_match(x, '-?\d+(\.\d+)?') AND isfinite(try_cast(x AS DOUBLE)), x, NULL) FOR x IN text]
            AS fractional
    FROM bound
)
SELECT line_id, file_name, status, try_cast(whole[1] AS BIGINT) AS ticket_id, text[2] AS created_datetime,
    fractional[3]::DOUBLE AS latitude, fractional[4]::DOUBLE AS longitude, text[5] AS junction_name,
    text[6] AS vehicle_type, text[7] AS violation_type, text[8] AS offence_code, text[9] AS police_station,
    text[10] AS center_code, text[11] AS data_sent_to_scita, try_cast(whole[12] AS INT) AS hour_ist,
    try_cast(whole[13] AS INT) AS weekday_num, try_cast(whole[14] AS INT) AS month, text[15] AS day_of_week,
    try_cast(whole[16] AS INT) AS weekend, try_cast(whole[17] AS INT) AS peak_hour
FROM typed
