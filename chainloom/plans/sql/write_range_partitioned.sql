SELECT CASE WHEN block_id >= 380000 THEN block_id // 10000 * 10000
            WHEN block_id >= 350000 THEN 350000
            WHEN block_id >= 300000 THEN 300000
            WHEN block_id >= 200000 THEN 200000
            WHEN block_id >= 0 THEN 0
            ELSE -1 END AS band_start,
       count(*) AS row_count, min(block_id) AS min_height, max(block_id) AS max_height,
       sum(outs)::BIGINT AS outs_total
FROM stored_trxs
GROUP BY band_start
