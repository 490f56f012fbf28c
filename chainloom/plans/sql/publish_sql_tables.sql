-- uses: first_deliveries, feed_transactions, feed_outputs, feed_follow_inputs
WITH stages (stage) AS (VALUES ('before'), ('after')),
added AS (SELECT 'after' AS stage, height FROM first_deliveries ANTI JOIN stored_blocks ON id = height),
outputs AS (
    SELECT stage, tx_hash, index, address, value FROM stages, stored_outputs
    UNION ALL SELECT stage, tx_hash, index, address, value FROM added JOIN feed_outputs USING (height)
),
inputs AS (
    SELECT stage, in_hash AS tx_hash, in_index AS index FROM stages, stored_inputs
    UNION ALL SELECT stage, in_hash, in_index FROM added JOIN feed_follow_inputs USING (height)
),
lowest AS (
    SELECT * FROM outputs WHERE address IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stage, tx_hash, index ORDER BY address, value) = 1
),
spent AS (SELECT stage, address, value FROM inputs JOIN lowest USING (stage, tx_hash, index)),
amounts (stage, table_name, amount) AS (
    SELECT stage, 'blocks', blksize FROM stages, stored_blocks
    UNION ALL SELECT stage, 'blocks', size FROM added JOIN first_deliveries USING (height)
    UNION ALL SELECT stage, 'trxs', outs FROM stages, stored_trxs
    UNION ALL SELECT stage, 'trxs', len(vout) FROM added JOIN feed_transactions USING (height)
    UNION ALL SELECT stage, 'outputs', coalesce(value, 0) FROM outputs
    UNION ALL SELECT stage, 'inputs', index FROM inputs
    UNION ALL SELECT stage, 'spent', value FROM spent
    UNION ALL SELECT stage, 'accounts', r.value - s.value
    FROM (SELECT stage, address, sum(value) AS value FROM outputs GROUP BY ALL) r
    JOIN (SELECT stage, address, sum(value) AS value FROM spent GROUP BY ALL) s USING (stage, address)
)
SELECT stage, table_name, count(amount) AS row_count, coalesce(sum(amount), 0)::BIGINT AS total
FROM (
    SELECT stage, unnest(['blocks', 'trxs', 'outputs', 'inputs', 'spent', 'accounts']) AS table_name
    FROM stages
)
LEFT JOIN amounts USING (stage, table_name)
GROUP BY ALL
