-- uses: records
WITH verdicts AS (
    FROM ticket_reviews WHERE reviewed_at IS NOT NULL AND outcome IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT row_id, r.ticket_id, r.validated AS validated_before,
    coalesce(upper(outcome) IN ('TRUE', '1'), r.validated) AS validated, review_id,
    make_timestamp(epoch_us(reviewed_at)) AS reviewed_at
FROM records r LEFT JOIN verdicts USING (ticket_id)
