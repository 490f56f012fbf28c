-- uses: complete_outputs, feed_outputs, feed_bulk_inputs
WITH outputs AS (
    SELECT tx_hash, index, address, value, false AS output_is_new FROM complete_outputs
    UNION ALL
    SELECT tx_hash, index, address, value, true FROM feed_outputs
    WHERE height NOT IN (SELECT id FROM stored_blocks)
),
inputs AS (
    SELECT in_hash, in_index, false AS input_is_new FROM stored_inputs
    UNION ALL
    SELECT in_hash, in_index, true FROM feed_bulk_inputs
    WHERE height NOT IN (SELECT id FROM stored_blocks)
)
SELECT hex(tx_hash) AS tx_hash, index, address, value, output_is_new, input_is_new
FROM outputs JOIN inputs ON in_hash = tx_hash AND in_index = index
WHERE output_is_new OR input_is_new
