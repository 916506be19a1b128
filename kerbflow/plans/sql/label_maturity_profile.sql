-- uses: dated_tickets
SELECT count(*) AS records, count(*) FILTER (junction_name <> 'No Junction') AS named_records,
    min(created_at)::DATE AS first_date, max(created_at)::DATE AS last_date,
    count(*) FILTER (NOT is_mature) AS april_records, avg((NOT is_mature)::INT) AS april_share,
    avg(validated::INT) FILTER (NOT is_mature) AS april_validated_rate,
    avg(validated::INT) FILTER (is_mature) AS mature_validated_rate
FROM dated_tickets
