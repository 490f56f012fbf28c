-- The first readable block summary for each height.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM node_blocks
),
fields AS (
    SELECT reply_id, fetched_at, height, j,
           j ->> '$.hash' AS hash, TRY_CAST(j ->> '$.size' AS INT) AS size, j ->> '$.tx[*]' AS txids
    FROM parsed
)
SELECT height, fetched_at, upper(hash) AS hash, size, [upper(t) FOR t IN txids] AS txids
FROM fields
WHERE json_type(j, '$.hash') = 'VARCHAR' AND regexp_full_match(hash, '[0-9a-fA-F]{64}')
  AND json_type(j, '$.size') = 'UBIGINT' AND size > 0
  AND json_type(j, '$.tx') = 'ARRAY' AND list_distinct(json_type(j, '$.tx[*]')) = ['VARCHAR']
  AND list_bool_and([regexp_full_match(t, '[0-9a-fA-F]{64}') FOR t IN txids])
QUALIFY row_number() OVER (PARTITION BY height ORDER BY reply_id) = 1
