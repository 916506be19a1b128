-- uses: rank_repeat_hotspots
SELECT count(*) AS cells, count(*) FILTER (tier = 'Critical') AS critical_cells,
    count(*) FILTER (tier = 'High') AS high_cells, avg(persistence) AS avg_persistence
FROM rank_repeat_hotspots
