-- uses: build_spillover_graph
SELECT count(*) AS nodes, (SELECT count(*) FROM spillover_edges) AS edges,
    count(*) FILTER (out_edges = 0 AND in_edges = 0) AS isolated_nodes,
    max(spillover_centrality) AS max_centrality
FROM build_spillover_graph
