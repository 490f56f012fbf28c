-- The lowest height of each stored transaction, null if it has none.
SELECT hash AS tx_hash, min(block_id) AS height, floor(height / 144)::BIGINT AS period
FROM stored_trxs
GROUP BY hash
