-- uses: first_summaries
SELECT unnest(generate_series(0, max(height))) AS height FROM first_summaries
EXCEPT SELECT id FROM stored_blocks
