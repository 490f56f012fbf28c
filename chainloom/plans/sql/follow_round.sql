-- uses: complete_outputs, fetched_transactions, fetched_outputs, fetched_inputs
WITH blocks AS (SELECT * FROM fetched_transactions WHERE tx_pos = 0 ORDER BY height LIMIT 10),
outputs AS (
    SELECT tx_hash, index, address, value FROM complete_outputs
    UNION ALL
    SELECT tx_hash, index, address, value FROM fetched_outputs SEMI JOIN blocks USING (height)
),
spent AS (
    SELECT height, value
    FROM fetched_inputs i JOIN outputs o ON i.in_hash = o.tx_hash AND i.in_index = o.index
    QUALIFY row_number() OVER (PARTITION BY height, tx_pos, i.index ORDER BY address, value) = 1
)
SELECT height AS id, block_hash AS hash, txid AS coinbase, blksize,
       (SELECT count(*) FROM fetched_transactions r WHERE r.height = b.height) AS trxs_rows,
       (SELECT count(*) FROM fetched_outputs r WHERE r.height = b.height) AS output_rows,
       (SELECT count(*) FROM fetched_inputs r WHERE r.height = b.height) AS input_rows,
       (SELECT count(*) FROM spent r WHERE r.height = b.height) AS spent_rows,
       (SELECT coalesce(sum(value), 0)::BIGINT FROM spent r WHERE r.height = b.height)
           AS spent_value
FROM blocks b
