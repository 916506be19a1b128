-- uses: cell_records
WITH counted AS (
    SELECT *,
        count(hour_ist) OVER (PARTITION BY lat_index, lon_index, hour_ist) AS same_hour,
        count(vehicle_type) OVER (PARTITION BY lat_index, lon_index, vehicle_type) AS same_vehicle,
        count(police_station) OVER (PARTITION BY lat_index, lon_index, police_station) AS same_station
    FROM cell_records
)
SELECT lat_index, lon_index, lat_index * 0.001::DOUBLE AS lat, lon_index * 0.001::DOUBLE AS lon,
    count(*) AS total_viol, avg(cis::DECIMAL(18, 4)) AS avg_cis, max(cis) AS max_cis,
    max(near_junction) AS near_junction, count(DISTINCT date_trunc('week', created_at)) AS weeks_active,
    count(DISTINCT date_trunc('month', local_time)) AS months_active,
    first(hour_ist ORDER BY same_hour DESC, hour_ist) AS top_hour,
    first(vehicle_type ORDER BY same_vehicle DESC, vehicle_type) AS top_vehicle,
    first(police_station ORDER BY same_station DESC, police_station) AS police_station
FROM counted
GROUP BY lat_index, lon_index
