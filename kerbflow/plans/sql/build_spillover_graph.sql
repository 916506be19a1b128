-- uses: spillover_edges
WITH RECURSIVE links AS (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share FROM spillover_edges
), nodes AS (
    SELECT junction_name, lat, lon, coalesce(stress, 0) AS stress,
        coalesce(total_violations, 0) AS total_violations,
        (SELECT count(*) FROM links WHERE source = junction_name) AS out_edges,
        (SELECT count(*) FROM links WHERE target = junction_name) AS in_edges,
        count(*) OVER () AS n
    FROM junction_profiles LEFT JOIN smoothed_junction_stress USING (junction_name)
), ranks AS (
    SELECT 0 AS iteration, junction_name, out_edges, n, 1 / n AS value, 'infinity'::DOUBLE AS change FROM nodes
    UNION ALL
    SELECT iteration + 1, junction_name, out_edges, n, updated, sum(abs(updated - value)) OVER ()
    FROM (
        SELECT r.*,
            0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(out_edges = 0, value, 0)) OVER () / n) AS updated
        FROM ranks r LEFT JOIN (
            SELECT target, sum(share * value) AS received FROM links JOIN ranks ON source = junction_name
            GROUP BY target
        ) ON target = r.junction_name
        WHERE iteration < 100 AND change >= n * 1e-6
    )
)
SELECT nodes.* EXCLUDE (n), value AS spillover_centrality
FROM nodes JOIN ranks USING (junction_name)
QUALIFY iteration = max(iteration) OVER ()
