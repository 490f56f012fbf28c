-- The outputs rows of the first deliveries.
-- uses: feed_whole_outputs
SELECT height, tx_pos, tx_hash, index, value, unnest(addresses) AS address FROM feed_whole_outputs
