-- uses: missing_heights
SELECT count(*) AS missing_count FROM missing_heights
