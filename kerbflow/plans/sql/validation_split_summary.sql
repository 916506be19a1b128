-- uses: dated_tickets
WITH sizes AS (
    SELECT validated, round(count(*) / 5)::BIGINT AS test, count(*) - test AS train
    FROM dated_tickets WHERE is_mature GROUP BY validated
)
SELECT split, sum(size)::BIGINT AS records, sum(size * validated::INT)::BIGINT AS positives,
    positives / records AS positive_rate, (records - positives) / greatest(positives, 1) AS positive_weight
FROM sizes UNPIVOT (size FOR split IN (test, train))
WHERE size > 0
GROUP BY split
