-- uses: list_items
-- All raw columns, cleaned. In the files built on this one, casting a double to BIGINT rounds half to even.
WITH stripped AS (
    SELECT *, regexp_replace(created_datetime, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS time_text
    FROM violations
)
SELECT
    stripped.* EXCLUDE (time_text) REPLACE (
        coalesce(junction_name, 'No Junction') AS junction_name,
        coalesce(regexp_replace(upper(vehicle_type), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), 'UNKNOWN')
            AS vehicle_type,
        CASE WHEN abs(latitude) <= 90 THEN latitude END AS latitude,
        CASE WHEN abs(longitude) <= 180 THEN longitude END AS longitude
    ),
    coalesce(types.items, []) AS violation_types,
    coalesce(codes.items, []) AS offence_codes,
    CASE WHEN regexp_full_match(
        time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
    ) THEN make_timestamp(epoch_us(
        try_cast(time_text || if(regexp_matches(time_text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)
    )) END AS created_at,
    coalesce(upper(data_sent_to_scita) IN ('TRUE', '1'), false) AS validated
FROM stripped
    LEFT JOIN list_items types ON types.text = violation_type
    LEFT JOIN list_items codes ON codes.text = offence_code
