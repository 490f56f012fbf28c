-- uses: bulk_load_chain, feed_outputs, feed_follow_inputs
WITH spent AS (
    SELECT address, value
    FROM feed_follow_inputs i JOIN feed_outputs o ON i.in_hash = o.tx_hash AND i.in_index = o.index
    QUALIFY row_number() OVER (PARTITION BY i.height, i.tx_pos, i.index ORDER BY address, value) = 1
),
accounts AS (
    SELECT r.value - s.value AS value
    FROM (SELECT address, sum(value) AS value FROM feed_outputs GROUP BY address) r
    JOIN (SELECT address, sum(value) AS value FROM spent GROUP BY address) s USING (address)
)
SELECT * FROM bulk_load_chain WHERE table_name IN ('blocks', 'trxs', 'outputs')
UNION ALL SELECT 'inputs', count(*), coalesce(sum(in_index), 0)::BIGINT FROM feed_follow_inputs
UNION ALL SELECT 'spent', count(*), coalesce(sum(value), 0)::BIGINT FROM spent
UNION ALL SELECT 'accounts', count(*), coalesce(sum(value), 0)::BIGINT FROM accounts
