-- uses: sound_deliveries
SELECT date_trunc('hour', make_timestamp(epoch_us(d.sent_at))) AS hour_start,
       count(*) AS deliveries, count(*) - count(s.height) AS unsound,
       count(DISTINCT s.height) AS heights, coalesce(sum(len(s.txs)), 0)::BIGINT AS tx_count,
       coalesce(sum(s.size), 0)::BIGINT AS bytes_total, max(s.height) AS max_height
FROM chain_feed d LEFT JOIN sound_deliveries s USING (arrival_id)
GROUP BY hour_start
