-- uses: coin_lives
WITH held AS (
    SELECT request_id, value
    FROM lookups JOIN coin_lives USING (address)
    WHERE (at_height IS NULL OR born <= at_height) AND (spent_at IS NULL OR spent_at > at_height)
)
SELECT request_id, count(value) AS coins, coalesce(sum(value), 0)::BIGINT AS balance
FROM lookups LEFT JOIN held USING (request_id)
WHERE address IS NOT NULL
GROUP BY request_id
