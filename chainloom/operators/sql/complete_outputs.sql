-- The stored output rows without a null.
SELECT tx_hash, index, address, value::BIGINT AS value FROM stored_outputs
WHERE tx_hash IS NOT NULL AND address IS NOT NULL AND value IS NOT NULL
