-- uses: scored
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS record_id, vehicle_weight, near_junction,
    near_crossing, main_road, prox_score, time_mult, cis
FROM scored
