-- uses: coins, transaction_fees
SELECT id, blksize, count(m.hash) AS tx_count, coalesce(sum(c.value), 0)::BIGINT AS output_value,
       count(fee) AS priced_txs, coalesce(sum(fee), 0)::BIGINT AS fees,
       median(fee_rate) AS median_fee_rate
FROM stored_blocks
LEFT JOIN (SELECT DISTINCT block_id, hash FROM stored_trxs) m ON block_id = id
LEFT JOIN (SELECT tx_hash, sum(value) AS value FROM coins GROUP BY tx_hash) c ON c.tx_hash = m.hash
LEFT JOIN transaction_fees f ON f.tx_hash = hex(m.hash)
GROUP BY id, blksize
