-- The accounts of a ledger that holds just the first deliveries, under the bulk rules.
-- uses: feed_outputs, feed_pairs
SELECT address, (received - spent)::BIGINT AS value
FROM (SELECT address, sum(value) AS received FROM feed_outputs GROUP BY address)
JOIN (SELECT address, sum(value) AS spent FROM feed_pairs GROUP BY address) USING (address)
