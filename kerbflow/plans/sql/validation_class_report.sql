-- uses: validation_threshold_sweep
WITH best AS (
    FROM validation_threshold_sweep WHERE is_best
), classes AS (
    SELECT 'validated' AS label, tp + fn AS support, precision, recall, f1_validated AS f1 FROM best
    UNION ALL
    SELECT 'not_validated', tn + fp, tn / greatest(tn + fn, 1), tn / greatest(tn + fp, 1), f1_not_validated
    FROM best
), lines AS (
    FROM classes
    UNION ALL
    SELECT 'macro_avg', sum(support)::BIGINT, avg(precision), avg(recall), avg(f1) FROM classes
    UNION ALL
    SELECT 'weighted_avg', sum(support)::BIGINT,
        sum(COLUMNS('precision|recall|f1') * support) / greatest(sum(support), 1)
    FROM classes
)
SELECT *, (SELECT (tp + tn) / greatest(tp + fp + fn + tn, 1) FROM best) AS accuracy FROM lines
