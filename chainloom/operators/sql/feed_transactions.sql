-- The transactions of the first deliveries.
-- uses: first_deliveries
SELECT height, tx_pos, tx.txid, tx.size, tx.vin, tx.vout,
       [i FOR i IN tx.vin IF i.prev_txid <> unhex(repeat('0', 64))] AS real_vin
FROM (
    SELECT height, (generate_subscripts(txs, 1) - 1)::INT AS tx_pos, unnest(txs) AS tx
    FROM first_deliveries
)
