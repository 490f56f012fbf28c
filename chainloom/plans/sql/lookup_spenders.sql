-- uses: txid_requests
SELECT DISTINCT request_id, hex(i.tx_hash) AS tx_hash, index, in_index
FROM txid_requests r JOIN stored_inputs i ON i.in_hash = r.tx_hash
WHERE out_index IS NULL OR out_index = in_index
