-- uses: complete_outputs
SELECT DISTINCT hex(i.tx_hash) AS tx_hash, i.index, hex(i.in_hash) AS in_hash, in_index,
       CASE WHEN i.in_hash NOT IN (SELECT hash FROM stored_trxs) THEN 'unknown_transaction'
            WHEN in_index < 0
              OR in_index >= (SELECT max(outs) FROM stored_trxs WHERE hash = i.in_hash)
                THEN 'no_such_output'
            WHEN EXISTS (FROM stored_outputs o WHERE o.tx_hash = i.in_hash AND o.index = in_index)
                THEN 'incomplete_row'
            ELSE 'no_address' END AS reason
FROM stored_inputs i ANTI JOIN complete_outputs c ON c.tx_hash = i.in_hash AND c.index = i.in_index
WHERE i.in_hash <> unhex(repeat('0', 64))
