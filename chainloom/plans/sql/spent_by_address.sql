-- uses: stored_pairs
SELECT address, sum(value)::BIGINT AS value FROM stored_pairs GROUP BY address
