-- The first sound delivery for each height.
-- uses: sound_deliveries
SELECT * FROM sound_deliveries
WHERE arrival_id IN (SELECT min(arrival_id) FROM sound_deliveries GROUP BY height)
