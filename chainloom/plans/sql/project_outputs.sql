-- uses: feed_outputs
SELECT value, index, address, hex(tx_hash) AS tx_hash FROM feed_outputs
