-- uses: positive_balances
WITH ranked AS (
    SELECT balance, row_number() OVER (ORDER BY balance) AS i,
           count(*) OVER () AS n, sum(balance) OVER () AS t
    FROM positive_balances
)
SELECT ceil(100 * i / n)::INT AS percentile, count(*) AS owners, min(balance) AS min_balance,
       max(balance) AS max_balance, sum(balance)::BIGINT AS balance_total,
       sum(balance_total) OVER (ORDER BY percentile) / t AS cumulative_share,
       2 * sum(sum(i::HUGEINT * balance)) OVER () / (n * t) - (n + 1) / n AS gini
FROM ranked
GROUP BY percentile, n, t
