-- uses: spillover_edges
WITH RECURSIVE links AS (
    SELECT source, target FROM spillover_edges UNION SELECT target, source FROM spillover_edges
), reach AS (
    SELECT junction_name, junction_name AS reached FROM junction_profiles
    UNION
    SELECT junction_name, target FROM reach JOIN links ON source = reached
), named AS (
    SELECT junction_name, min(reached) AS cluster_name FROM reach GROUP BY junction_name
)
SELECT junction_name, cluster_name, count(*) OVER members AS cluster_size,
    (sum(violation_count) OVER members)::BIGINT AS cluster_violations
FROM named JOIN junction_profiles USING (junction_name)
WINDOW members AS (PARTITION BY cluster_name)
