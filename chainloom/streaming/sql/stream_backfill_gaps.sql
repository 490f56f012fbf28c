-- uses: first_deliveries
WITH blocks AS (
    SELECT id, hash, coinbase, blksize, NULL AS arrival_id, 0 AS added FROM stored_blocks
    UNION ALL
    SELECT height, hash, txs[1].txid, size, arrival_id, len(txs) FROM first_deliveries
    WHERE height NOT IN (SELECT id FROM stored_blocks)
)
SELECT id, hex(hash) AS hash, hex(coinbase) AS coinbase, blksize, arrival_id,
       added + (SELECT count(*) FROM stored_trxs WHERE block_id = id) AS trxs_rows
FROM blocks
