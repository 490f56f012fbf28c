-- uses: first_deliveries
SELECT height AS id, hex(hash) AS hash, hex(txs[1].txid) AS coinbase, size AS blksize
FROM first_deliveries
