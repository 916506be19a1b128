-- uses: dated_impact
SELECT scenario_id, s.junction_name, restriction_pct, records AS violations_affected,
    baseline AS baseline_total_cis, baseline - restriction_pct * impact AS simulated_total_cis,
    restriction_pct * impact AS cis_reduction, 100 * cis_reduction / baseline AS congestion_delta_pct,
    CASE
        WHEN (restriction_pct BETWEEN 0 AND 1) IS NOT TRUE THEN 'Invalid restriction'
        WHEN records IS NULL THEN concat('Junction not found: ', s.junction_name)
    END AS error
FROM restriction_scenarios s
    LEFT JOIN dated_impact d ON s.junction_name = d.junction_name AND restriction_pct BETWEEN 0 AND 1
