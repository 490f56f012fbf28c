-- uses: stored_pairs
SELECT address, direction, hex(tx_hash) AS tx_hash, index, value::BIGINT AS value
FROM (
    SELECT *, 'received' AS direction FROM stored_outputs
    UNION ALL BY NAME
    SELECT *, 'spent' AS direction FROM stored_pairs
)
WHERE address IN (SELECT address FROM lookups)
