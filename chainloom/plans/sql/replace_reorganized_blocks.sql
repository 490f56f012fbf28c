-- uses: sound_deliveries
WITH successors AS (
    SELECT d.* FROM sound_deliveries d JOIN stored_blocks b ON b.id = d.height AND b.hash <> d.hash
    WHERE arrival_id IN (SELECT max(arrival_id) FROM sound_deliveries GROUP BY height)
),
new_txs AS (SELECT unnest(txs) AS tx FROM successors),
new_outputs AS (
    SELECT tx.txid, generate_subscripts(tx.vout, 1) - 1 AS index, unnest(tx.vout) AS o FROM new_txs
),
new_inputs AS (SELECT unnest(tx.vin) AS i FROM new_txs),
kept_trxs AS (SELECT * FROM stored_trxs ANTI JOIN successors ON block_id = height),
lost AS (SELECT hash AS tx_hash FROM stored_trxs EXCEPT SELECT hash FROM kept_trxs),
blocks AS (
    SELECT blksize FROM stored_blocks ANTI JOIN successors ON id = height
    UNION ALL SELECT size FROM successors
),
trxs AS (SELECT outs FROM kept_trxs UNION ALL SELECT len(tx.vout) FROM new_txs),
outputs AS (
    SELECT tx_hash, index, address, value FROM stored_outputs ANTI JOIN lost USING (tx_hash)
    UNION ALL SELECT txid, index, unnest(o.addresses), o.value FROM new_outputs
),
inputs AS (
    SELECT in_hash, in_index FROM stored_inputs ANTI JOIN lost USING (tx_hash)
    UNION ALL
    SELECT i.prev_txid, if(i.prev_index >= 2147483648, i.prev_index - 4294967296, i.prev_index)
    FROM new_inputs
),
lowest AS (
    SELECT * FROM outputs WHERE address IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_hash, index ORDER BY address, value) = 1
),
spent AS (SELECT address, value FROM inputs JOIN lowest ON in_hash = tx_hash AND in_index = index),
accounts AS (
    SELECT r.value - s.value AS value
    FROM (SELECT address, sum(value) AS value FROM outputs GROUP BY address) r
    JOIN (SELECT address, sum(value) AS value FROM spent GROUP BY address) s USING (address)
)
SELECT 'blocks' AS table_name, count(*) AS row_count, coalesce(sum(blksize), 0)::BIGINT AS total
FROM blocks
UNION ALL SELECT 'trxs', count(*), coalesce(sum(outs), 0)::BIGINT FROM trxs
UNION ALL SELECT 'outputs', count(*), coalesce(sum(value), 0)::BIGINT FROM outputs
UNION ALL SELECT 'inputs', count(*), coalesce(sum(in_index), 0)::BIGINT FROM inputs
UNION ALL SELECT 'spent', count(*), coalesce(sum(value), 0)::BIGINT FROM spent
UNION ALL SELECT 'accounts', count(*), coalesce(sum(value), 0)::BIGINT FROM accounts
