-- uses: rank_junction_priorities
WITH shifts (shift_name, shift_hours, officers, zones) AS (
    VALUES ('Morning', '06:00–14:00', 3, 5), ('Afternoon', '14:00–22:00', 4, 8), ('Night', '22:00–06:00', 2, 3)
), week AS (
    SELECT *, unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS day_name
    FROM shifts
)
SELECT day_name, shift_name, shift_hours,
    if(shift_name = 'Night' AND day_name IN ('Saturday', 'Sunday'), 1, officers) AS officer_count,
    (SELECT coalesce(list(junction_name ORDER BY priority_rank), []) FROM rank_junction_priorities)[:zones]
        AS zones_assigned,
    shift_name = 'Afternoon' AND day_name NOT IN ('Saturday', 'Sunday') AS is_peak
FROM week
