-- uses: scored
SELECT *, (latitude / 0.001::DOUBLE)::BIGINT AS lat_index, (longitude / 0.001::DOUBLE)::BIGINT AS lon_index
FROM scored
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
