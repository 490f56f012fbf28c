-- uses: positive_balances
SELECT (row_number() OVER (ORDER BY balance DESC, address))::INT AS place, address, balance, coins,
       balance / sum(balance) OVER () AS share
FROM positive_balances
QUALIFY place <= 100
