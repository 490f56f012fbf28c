-- uses: coin_lives
SELECT address, height, sum(credit)::BIGINT AS received, sum(debit)::BIGINT AS spent,
       (sum(received - spent) OVER (PARTITION BY address ORDER BY height))::BIGINT AS balance
FROM (
    SELECT address, born AS height, value AS credit, 0 AS debit FROM coin_lives
    UNION ALL SELECT address, spent_at, 0, value FROM coin_lives WHERE spent_at IS NOT NULL
)
GROUP BY address, height
