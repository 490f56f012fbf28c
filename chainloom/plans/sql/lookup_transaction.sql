-- uses: txid_requests
SELECT request_id, 'trxs' AS table_name, block_id, ins, outs
FROM txid_requests JOIN stored_trxs ON hash = tx_hash
UNION ALL BY NAME
SELECT request_id, 'outputs' AS table_name, index, address, value::BIGINT AS value
FROM txid_requests JOIN stored_outputs USING (tx_hash)
UNION ALL BY NAME
SELECT request_id, 'inputs' AS table_name, index, hex(in_hash) AS in_hash, in_index
FROM txid_requests JOIN stored_inputs USING (tx_hash)
