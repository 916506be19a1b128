-- uses: scored
SELECT junction_name, count(*) AS records, sum(cis::DECIMAL(18, 4))::DOUBLE AS impact,
    (sum(sum(cis::DECIMAL(18, 4))) OVER ())::DOUBLE AS baseline
FROM scored
WHERE created_at IS NOT NULL
GROUP BY junction_name
