-- uses: territory_rosters
SELECT plan_name, count(*) AS total_weekly_shifts,
    (avg(officer_count) * 10)::BIGINT / 10 AS avg_officers_per_shift,
    count(*) FILTER (is_peak) AS peak_coverage_shifts
FROM territory_rosters
GROUP BY plan_name
