-- uses: coin_lives
SELECT spent_at AS height, count(*) AS coins, sum(value)::BIGINT AS value_total,
       max(spent_at - born) AS oldest_age,
       sum((value / 100000000) * ((spent_at - born) / 144)) AS coin_days
FROM coin_lives
WHERE spent_at IS NOT NULL
GROUP BY spent_at
