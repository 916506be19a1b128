-- uses: congestion_drivers
SELECT driver, count(*) AS records, sum(cis::DECIMAL(18, 4))::DOUBLE AS total_cis
FROM congestion_drivers
GROUP BY driver
