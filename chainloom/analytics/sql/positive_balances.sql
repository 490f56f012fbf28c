-- The owners whose unspent coins add up to more than nothing.
-- uses: unspent_coins
SELECT address, sum(value)::BIGINT AS balance, count(*) AS coins
FROM unspent_coins GROUP BY address HAVING balance > 0
