-- uses: rank_junction_priorities, dated_impact
SELECT junction_name, restriction_pct, records AS violations_affected, baseline AS baseline_total_cis,
    baseline - restriction_pct * impact AS simulated_total_cis, restriction_pct * impact AS cis_reduction,
    100 * cis_reduction / baseline AS congestion_delta_pct,
    CASE WHEN records IS NULL THEN 'Junction not found: ' || junction_name END AS error
FROM (
    SELECT junction_name, unnest([0.25, 0.5, 0.75, 1]::DOUBLE[]) AS restriction_pct
    FROM rank_junction_priorities WHERE priority_rank <= 5
) LEFT JOIN dated_impact USING (junction_name)
