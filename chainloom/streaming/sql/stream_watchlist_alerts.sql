-- uses: feed_outputs
SELECT height, tx_pos, address, hex(tx_hash) AS tx_hash,
       count(*) AS output_count, sum(value)::BIGINT AS amount,
       EXISTS (FROM watchlist w WHERE w.address = o.address AND reason = 'flagged') AS flagged
FROM (SELECT DISTINCT * FROM feed_outputs) o
WHERE address IN (SELECT address FROM watchlist)
GROUP BY height, tx_pos, address, tx_hash
