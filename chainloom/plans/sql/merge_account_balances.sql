-- uses: address_totals, feed_outputs, backfill_spent_delta
WITH entries (address, credit, debit, is_new) AS (
    SELECT address, received, spent, false FROM address_totals
    UNION ALL
    SELECT address, value, 0, true FROM feed_outputs
    WHERE height NOT IN (SELECT id FROM stored_blocks)
    UNION ALL
    SELECT address, 0, value, true FROM backfill_spent_delta
)
SELECT address, sum(credit)::BIGINT AS received, sum(debit)::BIGINT AS spent,
       received - spent AS balance,
       CASE WHEN bool_and(is_new) THEN 'inserted'
            WHEN sum(credit) FILTER (is_new) <> 0 OR sum(debit) FILTER (is_new) <> 0 THEN 'updated'
            ELSE 'unchanged' END AS action
FROM entries
GROUP BY address
