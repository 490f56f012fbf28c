-- The outputs of the first deliveries, each with its list of addresses.
-- uses: feed_transactions
SELECT height, tx_pos, tx_hash, index, o.value, o.addresses
FROM (
    SELECT height, tx_pos, txid AS tx_hash,
           (generate_subscripts(vout, 1) - 1)::INT AS index, unnest(vout) AS o
    FROM feed_transactions
)
