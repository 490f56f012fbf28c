-- The inputs rows of the fetched blocks, under the follow rules.
-- uses: fetched_transactions
SELECT height, tx_pos, tx_hash, index, unhex(i.prev_txid) AS in_hash,
       if(i.prev_index >= 2147483648, i.prev_index - 4294967296, i.prev_index) AS in_index
FROM (
    SELECT height, tx_pos, unhex(txid) AS tx_hash,
           (generate_subscripts(vin, 1) - 1)::INT AS index, unnest(vin) AS i
    FROM fetched_transactions
)
