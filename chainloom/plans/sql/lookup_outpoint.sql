-- uses: txid_requests, lowest_matches
SELECT request_id,
       CASE WHEN r.tx_hash IS NULL THEN 'malformed' WHEN o.tx_hash IS NULL THEN 'not_found'
            ELSE 'found' END AS status,
       address, value
FROM txid_requests r LEFT JOIN lowest_matches o ON o.tx_hash = r.tx_hash AND o.index = r.out_index
WHERE out_index IS NOT NULL
