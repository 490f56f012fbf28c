-- uses: complete_outputs, fetched_outputs, fetched_inputs
WITH outputs AS (
    SELECT tx_hash, index, address, value FROM complete_outputs
    UNION ALL SELECT tx_hash, index, address, value FROM fetched_outputs
)
SELECT hex(i.tx_hash) AS tx_hash, i.index, address, value
FROM fetched_inputs i JOIN outputs o ON i.in_hash = o.tx_hash AND i.in_index = o.index
QUALIFY row_number() OVER (PARTITION BY height, tx_pos, i.index ORDER BY address, value) = 1
