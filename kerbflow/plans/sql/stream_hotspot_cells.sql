-- uses: cell_records
SELECT lat_index, lon_index, count(*) AS total_viol,
    count(DISTINCT date_trunc('week', created_at)) AS weeks_active, min(created_at) AS first_seen,
    max(created_at) AS last_seen
FROM cell_records
GROUP BY ALL
