-- uses: scored
SELECT junction_name, date_trunc('hour', created_at) AS hour_start, count(*) AS violations,
    count(*) FILTER (vehicle_weight >= 2) AS heavy_vehicles, sum(fine_amount)::BIGINT AS fine_total
FROM scored
WHERE junction_name <> 'No Junction' AND created_at IS NOT NULL
GROUP BY ALL
