-- uses: feed_faults, sound_deliveries
SELECT arrival_id, rule, height FROM feed_faults JOIN chain_feed USING (arrival_id)
UNION ALL
SELECT arrival_id, 'repeated_height', height
FROM chain_feed d
WHERE height IN (SELECT id FROM stored_blocks)
   OR EXISTS (FROM sound_deliveries e WHERE e.height = d.height AND e.arrival_id < d.arrival_id)
