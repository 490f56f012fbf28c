-- uses: listed_transactions
SELECT height, block_hash, count(*) AS tx_count, count(*) - count(reply_id) AS missing_txs,
       CASE WHEN missing_txs = 0
            THEN make_timestamp(epoch_us(greatest(max(listed_at), max(fetched_at)))) END
           AS completed_at
FROM listed_transactions
GROUP BY height, block_hash
