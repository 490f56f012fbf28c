-- Each delivery with each rule of soundness that it breaks.
WITH txs AS (SELECT arrival_id, unnest(txs) AS tx FROM chain_feed),
ins AS (SELECT arrival_id, unnest(tx.vin) AS i FROM txs),
outs AS (SELECT arrival_id, unnest(tx.vout) AS o FROM txs),
payees AS (SELECT arrival_id, unnest(o.addresses) AS address FROM outs)
SELECT arrival_id, 'null_field' AS rule FROM chain_feed
WHERE hash IS NULL OR size IS NULL OR txs IS NULL
UNION SELECT arrival_id, 'null_field' FROM txs
WHERE tx.txid IS NULL OR tx.size IS NULL OR tx.vin IS NULL OR tx.vout IS NULL
UNION SELECT arrival_id, 'null_field' FROM ins WHERE i.prev_txid IS NULL OR i.prev_index IS NULL
UNION SELECT arrival_id, 'null_field' FROM outs WHERE o.value IS NULL OR o.addresses IS NULL
UNION SELECT arrival_id, 'null_field' FROM payees WHERE address IS NULL
UNION SELECT arrival_id, 'no_transactions' FROM chain_feed WHERE len(txs) = 0
UNION SELECT arrival_id, 'size_not_positive' FROM txs WHERE tx.size <= 0
UNION SELECT arrival_id, 'out_of_range' FROM chain_feed WHERE height < 0
UNION SELECT arrival_id, 'out_of_range' FROM outs WHERE o.value NOT BETWEEN 0 AND 9999999999999999
UNION SELECT arrival_id, 'out_of_range' FROM ins WHERE i.prev_index NOT BETWEEN 0 AND 4294967295
