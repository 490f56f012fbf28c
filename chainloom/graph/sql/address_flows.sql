-- uses: coins, spent_coins
WITH sent AS (
    SELECT spender AS tx_hash, address AS sender, sum(value) AS part,
           sum(part) OVER (PARTITION BY spender) AS whole
    FROM spent_coins GROUP BY spender, address
),
received AS (SELECT tx_hash, address AS recipient, sum(value) AS amount FROM coins GROUP BY ALL)
SELECT sender, recipient, count(*) AS tx_count, sum(amount * (part / whole)) AS flow
FROM sent JOIN received USING (tx_hash)
WHERE whole > 0
GROUP BY sender, recipient
