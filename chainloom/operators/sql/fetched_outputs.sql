-- The outputs rows of the fetched blocks.
-- uses: fetched_transactions
SELECT height, tx_hash, index, o.value, unnest(o.addresses) AS address
FROM (
    SELECT height, unhex(txid) AS tx_hash,
           (generate_subscripts(vout, 1) - 1)::INT AS index, unnest(vout) AS o
    FROM fetched_transactions
)
