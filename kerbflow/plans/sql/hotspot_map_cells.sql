-- uses: rank_repeat_hotspots
SELECT lat_index, lon_index, lat, lon, r.total_viol, persistence, hotspot_score, tier
FROM rank_repeat_hotspots r JOIN grid_cell_profiles USING (lat_index, lon_index)
WHERE tier <> 'Low'
