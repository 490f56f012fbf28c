-- uses: feed_transactions
SELECT height, tx_pos, hex(txid) AS txid, size FROM feed_transactions
