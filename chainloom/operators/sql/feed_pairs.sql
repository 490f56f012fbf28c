-- spent of the first deliveries under the bulk rules, with the height of each input.
-- uses: feed_outputs, feed_bulk_inputs
SELECT o.tx_hash, o.index, o.address, o.value, i.height
FROM feed_outputs o JOIN feed_bulk_inputs i ON i.in_hash = o.tx_hash AND i.in_index = o.index
