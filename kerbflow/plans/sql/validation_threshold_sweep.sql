-- uses: holdout_rates
WITH matrices AS (
    SELECT threshold_pct::INT AS threshold_pct,
        count(*) FILTER (validated) AS tp, count(*) FILTER (NOT validated) AS fp,
        (SELECT count(*) FROM holdout_rates WHERE validated) - tp AS fn,
        (SELECT count(*) FROM holdout_rates WHERE NOT validated) - fp AS tn
    FROM range(20, 90) AS thresholds (threshold_pct) LEFT JOIN holdout_rates ON rate >= threshold_pct / 100
    GROUP BY threshold_pct
)
SELECT *, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_validated,
    2 * tn / greatest(2 * tn + fp + fn, 1) AS f1_not_validated,
    (f1_validated + f1_not_validated) / 2 AS macro_f1,
    row_number() OVER (ORDER BY macro_f1 DESC, threshold_pct) = 1 AS is_best
FROM matrices
