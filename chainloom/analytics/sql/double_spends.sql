-- uses: tx_heights
SELECT hex(c.in_hash) AS in_hash, in_index, hex(c.tx_hash) AS tx_hash, height,
       count(*) OVER (PARTITION BY c.in_hash, in_index) AS spenders,
       (row_number() OVER (PARTITION BY c.in_hash, in_index
                           ORDER BY height NULLS LAST, c.tx_hash))::INT AS spend_order
FROM (SELECT DISTINCT in_hash, in_index, tx_hash FROM stored_inputs) c
LEFT JOIN tx_heights USING (tx_hash)
WHERE c.in_hash <> unhex(repeat('0', 64))
QUALIFY spenders > 1
