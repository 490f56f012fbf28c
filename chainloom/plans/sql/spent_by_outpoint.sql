-- uses: stored_pairs
SELECT hex(tx_hash) AS tx_hash, index, address, value FROM stored_pairs
