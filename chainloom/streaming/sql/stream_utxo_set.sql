-- uses: feed_whole_outputs, feed_follow_inputs
SELECT hex(tx_hash) AS tx_hash, index, height, value, list_min(addresses) AS address
FROM feed_whole_outputs o
WHERE NOT EXISTS (FROM feed_follow_inputs i WHERE i.in_hash = o.tx_hash AND i.in_index = o.index)
QUALIFY row_number() OVER (PARTITION BY tx_hash, index ORDER BY height, tx_pos) = 1
