WITH txs AS (
    SELECT hash, count(*) AS copies, max(ins) AS ins, max(outs) AS outs,
           count(*) FILTER (block_id IN (SELECT id FROM stored_blocks)) AS placed,
           (SELECT count(DISTINCT index) FROM stored_inputs WHERE tx_hash = t.hash) AS found_ins,
           (SELECT count(DISTINCT index) FROM stored_outputs WHERE tx_hash = t.hash) AS found_outs
    FROM stored_trxs t
    GROUP BY hash
),
strays AS (
    (SELECT tx_hash FROM stored_inputs
     UNION SELECT tx_hash FROM stored_outputs WHERE tx_hash IS NOT NULL
     UNION SELECT coinbase FROM stored_blocks)
    EXCEPT SELECT hash FROM stored_trxs
)
SELECT hex(hash) AS tx_hash, 'repeated_txid' AS issue, 1::BIGINT AS expected, copies AS found
FROM txs WHERE copies > 1
UNION ALL SELECT hex(hash), 'input_count', ins, found_ins FROM txs WHERE ins <> found_ins
UNION ALL SELECT hex(hash), 'output_count', outs, found_outs FROM txs WHERE outs <> found_outs
UNION ALL SELECT hex(hash), 'no_block', 1, 0 FROM txs WHERE placed = 0
UNION ALL SELECT hex(tx_hash), 'no_transaction', 1, 0 FROM strays
