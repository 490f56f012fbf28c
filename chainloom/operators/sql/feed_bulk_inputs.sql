-- The inputs rows of the first deliveries, under the bulk rules.
-- uses: feed_follow_inputs
SELECT height, tx_pos, tx_hash,
       (row_number() OVER (PARTITION BY height, tx_pos ORDER BY index) - 1)::INT AS index,
       in_hash, in_index
FROM feed_follow_inputs
WHERE in_hash <> unhex(repeat('0', 64))
