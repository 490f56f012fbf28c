-- uses: feed_bulk_inputs
SELECT hex(tx_hash) AS tx_hash, index, hex(in_hash) AS in_hash, in_index FROM feed_bulk_inputs
