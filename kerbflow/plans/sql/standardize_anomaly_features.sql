-- uses: scored
WITH features AS (
    SELECT row_id, cis, vehicle_weight, prox_score, time_mult, coalesce(hour_ist, 0) AS hour_ist,
        coalesce(weekday_num, 0) AS weekday_num, near_junction, near_crossing
    FROM scored
)
SELECT row_id,
    coalesce((COLUMNS(* EXCLUDE (row_id)) - avg(COLUMNS(* EXCLUDE (row_id))) OVER ())
        / nullif(stddev_pop(COLUMNS(* EXCLUDE (row_id))) OVER (), 0), 0) AS "z_\0"
FROM features
