-- uses: build_spillover_graph
WITH aged AS (
    SELECT *, (max(epoch_us(latest_at)) OVER () - epoch_us(latest_at)) / 3.6e9 AS age FROM junction_profiles
), signals AS (
    SELECT junction_name, cis_mean, stress, spillover_centrality,
        1 - age / (max(age) OVER () + 1) AS recency_score, 0.05 * validated_pct AS quality_bonus
    FROM aged JOIN build_spillover_graph USING (junction_name)
), weights (signal, share) AS (
    VALUES ('cis_mean', 0.40), ('stress', 0.28), ('spillover_centrality', 0.17), ('recency_score', 0.10),
        ('quality_bonus', 0.05)
)
SELECT junction_name, signal, value,
    share * (value - min(value) OVER alike) / (max(value) OVER alike - min(value) OVER alike + 1e-9)
        AS contribution
FROM signals UNPIVOT INCLUDE NULLS (value FOR signal IN (COLUMNS(* EXCLUDE (junction_name))))
    JOIN weights USING (signal)
WINDOW alike AS (PARTITION BY signal)
