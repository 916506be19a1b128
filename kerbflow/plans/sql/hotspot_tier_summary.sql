-- uses: rank_repeat_hotspots
SELECT tier, count(*) AS cells, sum(total_viol)::BIGINT AS violations, avg(persistence) AS avg_persistence,
    min(hotspot_score) AS min_score, max(hotspot_score) AS max_score
FROM rank_repeat_hotspots
GROUP BY tier
