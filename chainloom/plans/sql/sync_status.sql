-- uses: source_tip, block_count, resume_height, heights_missing_from_feed_tip
SELECT (FROM source_tip) AS source_tip, (FROM block_count) AS block_count,
       (FROM resume_height) AS resume_height,
       (SELECT count(*) FROM heights_missing_from_feed_tip) AS missing_count
