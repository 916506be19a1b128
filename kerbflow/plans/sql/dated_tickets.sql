-- uses: records
SELECT *, month IS DISTINCT FROM 4 AS is_mature FROM records WHERE created_at IS NOT NULL
