-- uses: records
WITH flagged AS (
    SELECT *,
        upper(coalesce(array_to_string(violation_types, '|'), '')) AS offences,
        CASE
            WHEN vehicle_type = 'TANKER' THEN 3
            WHEN vehicle_type IN ('BUS', 'TRUCK') THEN 2.5
            WHEN vehicle_type IN ('LGV', 'HGV', 'MINI TRUCK') THEN 2
            WHEN vehicle_type = 'MAXI-CAB' THEN 1.8
            WHEN vehicle_type IN ('PASSENGER AUTO', 'GOODS AUTO', 'AUTO') THEN 1.5
            WHEN vehicle_type = 'MOPED' THEN 0.6
            WHEN vehicle_type IN ('SCOOTER', 'MOTOR CYCLE') THEN 0.5
            WHEN vehicle_type = 'CYCLE' THEN 0.3
            ELSE 1
        END::DOUBLE AS vehicle_weight,
        (regexp_replace(lower(junction_name), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
            NOT IN ('no junction', 'nan', ''))::INT AS near_junction,
        contains(offences, 'CROSSING')::INT AS near_crossing,
        contains(offences, 'MAIN ROAD')::INT AS main_road
    FROM records
), factored AS (
    SELECT *,
        CASE
            WHEN near_junction = 1 AND near_crossing = 1 THEN 1
            WHEN near_junction = 1 THEN 0.8
            WHEN near_crossing = 1 THEN 0.6
            WHEN main_road = 1 THEN 0.5
            ELSE 0.3
        END::DOUBLE AS prox_score,
        CASE
            WHEN hour_ist BETWEEN 8 AND 10 OR hour_ist BETWEEN 17 AND 20 THEN 1.5
            WHEN hour_ist IN (6, 7, 21) THEN 1.2
            WHEN hour_ist < 6 OR hour_ist > 21 THEN 0.6
            ELSE 1
        END::DOUBLE * if(coalesce(weekend, 0) = 0, 1, 0.85)::DOUBLE AS time_mult,
        prox_score * vehicle_weight * time_mult AS raw_impact
    FROM flagged
)
SELECT *,
    (raw_impact / max(raw_impact) OVER () * 10 * 1e4)::BIGINT / 1e4 AS cis,
    CASE
        WHEN regexp_matches(offences, 'PARKING NEAR ROAD CROSSING|PARKING NEAR JUNCTION') THEN 1000
        WHEN contains(offences, 'PARKING IN A MAIN ROAD') THEN 750
        ELSE 500
    END::BIGINT AS fine_amount,
    created_at + INTERVAL 330 MINUTE AS local_time
FROM factored
