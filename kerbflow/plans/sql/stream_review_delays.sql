-- uses: records
SELECT DISTINCT row_id, review_id, ticket_id, police_station,
    (epoch_us(reviewed_at) - epoch_us(created_at)) / 3.6e9 AS delay_hours,
    upper(outcome) IN ('TRUE', '1') AS upheld
FROM records JOIN ticket_reviews USING (ticket_id)
WHERE delay_hours >= 0
