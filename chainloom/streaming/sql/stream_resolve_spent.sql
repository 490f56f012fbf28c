-- uses: complete_outputs, feed_outputs, feed_follow_inputs
WITH outputs AS (
    SELECT tx_hash, index, address, value FROM complete_outputs
    UNION ALL
    SELECT tx_hash, index, address, value FROM feed_outputs
    WHERE height NOT IN (SELECT id FROM stored_blocks)
)
SELECT height, tx_pos, i.index, hex(i.tx_hash) AS tx_hash, address, value
FROM feed_follow_inputs i JOIN outputs o ON i.in_hash = o.tx_hash AND i.in_index = o.index
WHERE height NOT IN (SELECT id FROM stored_blocks)
QUALIFY row_number() OVER (PARTITION BY height, tx_pos, i.index ORDER BY address, value) = 1
