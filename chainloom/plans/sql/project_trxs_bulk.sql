-- uses: feed_transactions
SELECT height AS block_id, tx_pos, hex(txid) AS hash, len(real_vin)::INT AS ins,
       len(vout)::INT AS outs, 1 AS txsize, len(real_vin) = 0 AS coinbase
FROM feed_transactions
