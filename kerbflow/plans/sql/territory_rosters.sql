-- uses: rank_junction_priorities
WITH territories AS (
    SELECT police_station, list(junction_name ORDER BY priority_rank) AS names
    FROM junction_profiles JOIN rank_junction_priorities USING (junction_name)
    GROUP BY police_station
)
SELECT police_station, slot_id, plan_name, day_name, shift_name, shift_hours, officer_count, is_peak,
    names[:greatest(zone_count, 0)] AS zones_assigned
FROM territories JOIN shift_templates ON police_station IS NOT NULL
