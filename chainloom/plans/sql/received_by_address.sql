SELECT address, coalesce(sum(value), 0)::BIGINT AS value
FROM stored_outputs WHERE address IS NOT NULL GROUP BY address
