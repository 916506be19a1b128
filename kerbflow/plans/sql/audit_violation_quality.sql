-- uses: records
WITH checks AS (
    SELECT row_id,
        v.created_datetime IS NULL AS missing_time,
        v.created_datetime IS NOT NULL AND created_at IS NULL AS bad_time,
        r.latitude IS NULL OR r.longitude IS NULL AS unlocated,
        v.junction_name IS NULL AS missing_junction,
        v.vehicle_type IS NULL AS missing_vehicle,
        v.police_station IS NULL AS missing_station,
        v.hour_ist IS NULL OR v.weekday_num IS NULL OR v.month IS NULL OR v.day_of_week IS NULL
            OR v.weekend IS NULL OR v.peak_hour IS NULL AS missing_calendar,
        v.hour_ist <> hour(created_at + INTERVAL 330 MINUTE) AS hour_mismatch,
        coalesce(upper(v.data_sent_to_scita) NOT IN ('TRUE', 'FALSE', '1', '0'), true) AS unclear_flag,
        v.ticket_id IS NOT NULL AND row_number() OVER (PARTITION BY v.ticket_id ORDER BY row_id) > 1
            AS repeated_ticket,
        epoch_us(v.received_at) > epoch_us(created_at + INTERVAL 24 HOUR) AS late_upload
    FROM violations v JOIN records r USING (row_id)
    UNION ALL BY NAME
    SELECT NULL::BIGINT AS row_id
)
SELECT rule, count(*) FILTER (broken) AS failing_rows, failing_rows / nullif(count(row_id), 0) AS failing_share,
    min(row_id) FILTER (broken) AS first_row_id
FROM checks UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (row_id))))
GROUP BY rule
