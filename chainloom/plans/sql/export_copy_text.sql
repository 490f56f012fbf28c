WITH fields (table_name, delimiter, texts) AS (
    SELECT 'blocks', chr(9),
           [id::TEXT, '\\x' || hex(hash), '\\x' || hex(coinbase), blksize::TEXT]
    FROM stored_blocks
    UNION ALL
    SELECT 'trxs', chr(9),
           ['\\x' || hex(hash), ins::TEXT, outs::TEXT, txsize::TEXT, block_id::TEXT, coinbase::TEXT]
    FROM stored_trxs
    UNION ALL
    SELECT 'outputs', '|',
           [value::TEXT, index::TEXT,
            address.replace('\', '\\').replace('|', '\|')
                   .replace(chr(10), '\n').replace(chr(13), '\r'),
            '\\x' || hex(tx_hash)]
    FROM stored_outputs
    UNION ALL
    SELECT 'inputs', '|',
           ['\\x' || hex(tx_hash), index::TEXT, '\\x' || hex(in_hash), in_index::TEXT]
    FROM stored_inputs
)
SELECT table_name,
       list_reduce([coalesce(t, '\N') FOR t IN texts], lambda a, b: a || delimiter || b) AS line
FROM fields
