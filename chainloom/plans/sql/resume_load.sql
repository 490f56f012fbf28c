-- uses: resume_height, first_deliveries, feed_transactions, feed_outputs, feed_bulk_inputs
-- uses: export_jdbc, account_balances
WITH blocks AS (
    SELECT blksize FROM stored_blocks
    UNION ALL SELECT size FROM first_deliveries WHERE height >= (FROM resume_height)
),
trxs AS (
    SELECT outs FROM stored_trxs
    UNION ALL SELECT len(vout) FROM feed_transactions WHERE height >= (FROM resume_height)
),
outputs AS (
    SELECT tx_hash, index, address, value FROM stored_outputs
    UNION ALL
    SELECT tx_hash, index, address, value FROM feed_outputs WHERE height >= (FROM resume_height)
),
inputs AS (
    SELECT in_hash, in_index FROM stored_inputs
    UNION ALL SELECT in_hash, in_index FROM feed_bulk_inputs WHERE height >= (FROM resume_height)
),
spent AS (
    SELECT address, value FROM outputs JOIN inputs ON in_hash = tx_hash AND in_index = index
    WHERE address IS NOT NULL AND value IS NOT NULL
),
accounts AS (
    SELECT r.value - s.value AS value
    FROM (SELECT address, sum(value) AS value FROM outputs GROUP BY address) r
    JOIN (SELECT address, sum(value) AS value FROM spent GROUP BY address) s USING (address)
),
afterwards (table_name, row_count, total) AS (
    SELECT 'blocks', count(*), sum(blksize) FROM blocks
    UNION ALL SELECT 'trxs', count(*), sum(outs) FROM trxs
    UNION ALL SELECT 'outputs', count(*), sum(value) FROM outputs
    UNION ALL SELECT 'inputs', count(*), sum(in_index) FROM inputs
    UNION ALL SELECT 'spent', count(*), sum(value) FROM spent
    UNION ALL SELECT 'accounts', count(*), sum(value) FROM accounts
),
beforehand AS (
    SELECT table_name, row_count FROM export_jdbc
    UNION ALL SELECT 'accounts', count(*) FROM account_balances
)
SELECT table_name, a.row_count, coalesce(total, 0)::BIGINT AS total,
       a.row_count - b.row_count AS rows_added
FROM afterwards a JOIN beforehand b USING (table_name)
