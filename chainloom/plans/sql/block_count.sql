SELECT count(*) AS block_count FROM stored_blocks
