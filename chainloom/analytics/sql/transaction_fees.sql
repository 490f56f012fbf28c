-- uses: coins, spent_coins
WITH txs AS (
    SELECT hash, min(block_id) AS height, max(ins) AS ins, max(outs) AS outs, max(txsize) AS txsize
    FROM stored_trxs GROUP BY hash
),
used AS (
    SELECT spender AS hash, count(*) AS ins, sum(value)::BIGINT AS input_value
    FROM spent_coins GROUP BY spender
),
made AS (
    SELECT tx_hash AS hash, count(*) AS outs, sum(value)::BIGINT AS output_value
    FROM coins GROUP BY tx_hash
)
SELECT hex(hash) AS tx_hash, height, input_value, output_value, input_value - output_value AS fee,
       CASE WHEN txsize > 1 THEN fee / txsize END AS fee_rate
FROM txs JOIN used USING (hash, ins) JOIN made USING (hash, outs)
