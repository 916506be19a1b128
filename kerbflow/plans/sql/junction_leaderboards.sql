-- uses: junction_roi_report
WITH entries AS (
    SELECT 'stress' AS board, 20 AS size, junction_name, stress AS score FROM smoothed_junction_stress
    UNION ALL SELECT 'centrality', 20, junction_name, spillover_centrality FROM build_spillover_graph
    UNION ALL SELECT 'priority', 30, junction_name, priority_score FROM rank_junction_priorities
    UNION ALL SELECT 'roi', 20, junction_name, roi_ratio FROM junction_roi_report
    UNION ALL
    SELECT 'priority_map', 60, junction_name, priority_score
    FROM rank_junction_priorities JOIN junction_profiles USING (junction_name)
    WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT board,
    (row_number() OVER (PARTITION BY board ORDER BY round(score, 12) DESC NULLS LAST, junction_name))::INT
        AS position,
    junction_name, score
FROM entries
QUALIFY position <= size
