SELECT coalesce(max(id) + 1, 0) AS resume_height FROM stored_blocks
