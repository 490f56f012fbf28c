-- uses: coin_lives
SELECT height, count(*) FILTER (sign = 1) AS coins_born, count(*) FILTER (sign = -1) AS coins_spent,
       (sum(sum(sign)) OVER (ORDER BY height))::BIGINT AS unspent_coins,
       (sum(sum(sign * value)) OVER (ORDER BY height))::BIGINT AS unspent_value
FROM (
    SELECT born AS height, 1 AS sign, value FROM coin_lives
    UNION ALL SELECT spent_at, -1, value FROM coin_lives WHERE spent_at IS NOT NULL
)
GROUP BY height
