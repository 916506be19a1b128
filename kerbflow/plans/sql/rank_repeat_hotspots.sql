-- uses: grid_cell_profiles
WITH persistent AS (
    SELECT lat_index, lon_index, total_viol, avg_cis, weeks_active,
        (weeks_active / (SELECT greatest(count(DISTINCT date_trunc('week', created_at)), 1) FROM records)
            * 1e4)::BIGINT / 1e4 AS persistence
    FROM grid_cell_profiles
), blended AS (
    SELECT *, ((
        0.4 * ((total_viol - min(total_viol) OVER ()) / (max(total_viol) OVER () - min(total_viol) OVER () + 1e-9))
        + 0.3 * ((avg_cis - min(avg_cis) OVER ()) / (max(avg_cis) OVER () - min(avg_cis) OVER () + 1e-9))
        + 0.3 * persistence) * 1e4)::BIGINT / 1e4 AS hotspot_score
    FROM persistent
)
SELECT *, row_number() OVER (ORDER BY hotspot_score DESC, lat_index, lon_index) AS hotspot_rank,
    CASE
        WHEN hotspot_score >= quantile_cont(hotspot_score, 0.95) OVER () THEN 'Critical'
        WHEN hotspot_score >= quantile_cont(hotspot_score, 0.8) OVER () THEN 'High'
        WHEN hotspot_score >= quantile_cont(hotspot_score, 0.5) OVER () THEN 'Medium'
        ELSE 'Low'
    END AS tier
FROM blended
