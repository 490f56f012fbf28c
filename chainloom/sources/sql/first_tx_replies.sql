-- The first readable reply for each transaction of each block.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM node_txs
),
ins AS (SELECT reply_id, unnest(j -> '$.vin[*]') AS i FROM parsed),
outs AS (SELECT reply_id, unnest(j -> '$.vout[*]') AS o FROM parsed),
faulty AS (
    SELECT reply_id FROM ins
    WHERE (json_type(i, '$.prev_txid') = 'VARCHAR'
           AND regexp_full_match(i ->> '$.prev_txid', '[0-9a-fA-F]{64}')
           AND json_type(i, '$.prev_index') = 'UBIGINT'
           AND TRY_CAST(i ->> '$.prev_index' AS BIGINT) <= 4294967295) IS NOT TRUE
    UNION
    SELECT reply_id FROM outs
    WHERE (json_type(o, '$.value') = 'UBIGINT'
           AND TRY_CAST(o ->> '$.value' AS BIGINT) <= 9999999999999999
           AND json_type(o, '$.addresses') = 'ARRAY'
           AND list_has_all(['VARCHAR'], json_type(o, '$.addresses[*]'))) IS NOT TRUE
),
readable AS (
    SELECT reply_id, fetched_at,
           upper(j ->> '$.block_hash') AS block_hash, upper(j ->> '$.txid') AS txid,
           TRY_CAST(j ->> '$.size' AS INT) AS size,
           from_json(j -> '$.vin', '[{"prev_txid": "VARCHAR", "prev_index": "BIGINT"}]') AS vin,
           from_json(j -> '$.vout', '[{"value": "BIGINT", "addresses": ["VARCHAR"]}]') AS vout
    FROM parsed
    WHERE json_type(j, ['$.block_hash', '$.txid', '$.size', '$.vin', '$.vout'])
              = ['VARCHAR', 'VARCHAR', 'UBIGINT', 'ARRAY', 'ARRAY']
      AND reply_id NOT IN (SELECT reply_id FROM faulty)
)
SELECT * FROM readable
WHERE size > 0
  AND regexp_full_match(block_hash, '[0-9A-F]{64}') AND regexp_full_match(txid, '[0-9A-F]{64}')
QUALIFY row_number() OVER (PARTITION BY block_hash, txid ORDER BY reply_id) = 1
