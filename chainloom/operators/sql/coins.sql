-- One row per stored output: its lowest address and greatest value.
-- uses: complete_outputs
SELECT tx_hash, index, min(address) AS address, max(value) AS value,
       count(DISTINCT address) AS address_count
FROM complete_outputs
GROUP BY tx_hash, index
