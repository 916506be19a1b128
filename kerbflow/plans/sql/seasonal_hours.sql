-- uses: panel_history_features
WITH active AS (
    SELECT *, if(epoch(local_date) <= quantile_cont(epoch(local_date), 0.8) OVER (), 'train', 'test') AS split
    FROM panel_history_features
    WHERE roll24 > 0
)
SELECT *,
    coalesce(avg(violations) FILTER (split = 'train') OVER (PARTITION BY junction_name, local_hour), roll24)
        AS junc_hour_mean,
    coalesce(avg(violations) FILTER (split = 'train') OVER (PARTITION BY junction_name, isodow(local_date)), roll24)
        AS junc_dow_mean
FROM active
