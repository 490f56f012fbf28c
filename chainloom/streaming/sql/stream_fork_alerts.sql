-- uses: sound_deliveries, first_deliveries
SELECT d.height, hex(d.hash) AS rival_hash, hex(coalesce(b.hash, f.hash)) AS kept_hash,
       b.id IS NOT NULL AS was_stored, min(d.arrival_id) AS first_arrival_id, count(*) AS deliveries
FROM sound_deliveries d
JOIN first_deliveries f USING (height)
LEFT JOIN stored_blocks b ON b.id = d.height
WHERE d.hash <> coalesce(b.hash, f.hash)
GROUP BY ALL
