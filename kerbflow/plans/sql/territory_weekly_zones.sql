-- uses: rank_junction_priorities
SELECT p.police_station, date_trunc('week', created_at)::DATE AS week_start, junction_name,
    (row_number() OVER (PARTITION BY p.police_station, week_start ORDER BY priority_rank))::INT AS zone_rank,
    priority_rank, count(*) AS week_violations
FROM records JOIN junction_profiles p USING (junction_name) JOIN rank_junction_priorities USING (junction_name)
WHERE created_at IS NOT NULL AND p.police_station IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY p.police_station, week_start, junction_name, priority_rank
QUALIFY zone_rank <= 15
