-- uses: feed_outputs, feed_pairs
SELECT address, sum(credit)::BIGINT AS received, sum(debit)::BIGINT AS spent,
       received - spent AS balance, max(height) AS last_height
FROM (
    SELECT address, value AS credit, 0 AS debit, height FROM feed_outputs
    UNION ALL SELECT address, 0, value, height FROM feed_pairs
)
GROUP BY address
