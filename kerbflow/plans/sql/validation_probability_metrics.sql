-- uses: holdout_rates
WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY rate) + (count(*) OVER (PARTITION BY rate) - 1) / 2 AS mid_rank,
        avg(validated::INT) OVER (ORDER BY rate DESC) AS precision_here
    FROM holdout_rates
), totals AS (
    SELECT count(*) AS records, count(*) FILTER (validated) AS positives,
        sum(mid_rank) FILTER (validated) AS rank_sum,
        avg(precision_here) FILTER (validated) AS average_precision, avg((rate - validated::INT) ^ 2) AS brier
    FROM ranked
)
SELECT records, positives / nullif(records, 0) AS prevalence,
    (rank_sum - positives * (positives + 1) / 2) / nullif(positives * (records - positives), 0) AS roc_auc,
    average_precision, brier
FROM totals
