-- uses: feed_transactions
SELECT height, tx_pos, hex(txid) AS txid,
       len(real_vin) = 0 AS coinbase_bulk, tx_pos = 0 AS coinbase_follow
FROM feed_transactions
