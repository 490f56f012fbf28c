-- uses: feed_transactions
SELECT height AS block_id, tx_pos, hex(txid) AS hash, len(vin)::INT AS ins,
       len(vout)::INT AS outs, size AS txsize, tx_pos = 0 AS coinbase
FROM feed_transactions
