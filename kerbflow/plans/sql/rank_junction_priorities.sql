-- uses: priority_signals
SELECT junction_name,
    max(value) FILTER (signal = 'cis_mean') AS cis_mean,
    max(value) FILTER (signal = 'stress') AS stress,
    max(value) FILTER (signal = 'spillover_centrality') AS spillover_centrality,
    max(value) FILTER (signal = 'recency_score') AS recency_score,
    max(value) FILTER (signal = 'quality_bonus') AS quality_bonus,
    CASE WHEN count(contribution) = 5 THEN (sum(contribution) * 1e4)::BIGINT / 1e4 END AS priority_score,
    row_number() OVER (ORDER BY priority_score DESC NULLS LAST, junction_name) AS priority_rank
FROM priority_signals
GROUP BY junction_name
