-- uses: territory_rosters
SELECT plan_name, shift_name,
    (sum(officer_count) FILTER (day_name = 'Monday'))::BIGINT AS monday,
    (sum(officer_count) FILTER (day_name = 'Tuesday'))::BIGINT AS tuesday,
    (sum(officer_count) FILTER (day_name = 'Wednesday'))::BIGINT AS wednesday,
    (sum(officer_count) FILTER (day_name = 'Thursday'))::BIGINT AS thursday,
    (sum(officer_count) FILTER (day_name = 'Friday'))::BIGINT AS friday,
    (sum(officer_count) FILTER (day_name = 'Saturday'))::BIGINT AS saturday,
    (sum(officer_count) FILTER (day_name = 'Sunday'))::BIGINT AS sunday,
    count(*) AS shifts, count(*) FILTER (is_peak) AS peak_shifts, avg(officer_count) AS avg_officers
FROM territory_rosters
GROUP BY ALL
