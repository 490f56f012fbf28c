-- The requests that give a txid; tx_hash is null where it is malformed.
SELECT request_id, out_index,
       CASE WHEN regexp_full_match(txid, ' *[0-9a-fA-F]{64} *') THEN unhex(trim(txid, ' ')) END
           AS tx_hash
FROM lookups
WHERE txid IS NOT NULL
