-- The row with the lowest address and value of each stored outpoint.
-- uses: complete_outputs
SELECT * FROM complete_outputs
QUALIFY row_number() OVER (PARTITION BY tx_hash, index ORDER BY address, value) = 1
