-- uses: project_blocks
SELECT * FROM project_blocks
QUALIFY id >= max(id) OVER () // 2 AND id < max(id) OVER ()
