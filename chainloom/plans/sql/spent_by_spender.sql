-- uses: lowest_matches
SELECT hex(i.tx_hash) AS tx_hash, i.index, o.address, o.value
FROM stored_inputs i JOIN lowest_matches o ON i.in_hash = o.tx_hash AND i.in_index = o.index
