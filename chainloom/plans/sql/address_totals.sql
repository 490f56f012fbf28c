-- uses: stored_pairs
WITH credits AS (
    SELECT address, count(*) AS receipts, coalesce(sum(value), 0)::BIGINT AS received
    FROM stored_outputs WHERE address IS NOT NULL GROUP BY address
),
debits AS (
    SELECT address, count(*) AS spends, sum(value)::BIGINT AS spent
    FROM stored_pairs GROUP BY address
)
SELECT address, receipts, received, coalesce(spends, 0) AS spends, coalesce(spent, 0) AS spent,
       received - coalesce(spent, 0) AS balance
FROM credits LEFT JOIN debits USING (address)
