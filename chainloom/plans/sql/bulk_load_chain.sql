-- uses: first_deliveries, feed_transactions, feed_outputs, feed_bulk_inputs
-- uses: feed_pairs, feed_accounts
SELECT 'blocks' AS table_name, count(*) AS row_count, coalesce(sum(size), 0)::BIGINT AS total
FROM first_deliveries
UNION ALL SELECT 'trxs', count(*), coalesce(sum(len(vout)), 0)::BIGINT FROM feed_transactions
UNION ALL SELECT 'outputs', count(*), coalesce(sum(value), 0)::BIGINT FROM feed_outputs
UNION ALL SELECT 'inputs', count(*), coalesce(sum(in_index), 0)::BIGINT FROM feed_bulk_inputs
UNION ALL SELECT 'spent', count(*), coalesce(sum(value), 0)::BIGINT FROM feed_pairs
UNION ALL SELECT 'accounts', count(*), coalesce(sum(value), 0)::BIGINT FROM feed_accounts
