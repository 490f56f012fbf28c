-- The heights from 0 to the feed's tip that are not stored.
-- uses: source_tip
SELECT unnest(generate_series(0, source_tip)) AS height FROM source_tip
EXCEPT SELECT id FROM stored_blocks
