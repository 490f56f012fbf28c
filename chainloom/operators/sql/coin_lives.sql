-- The heights at which each coin is born and first spent.
-- uses: coins, spent_coins, tx_heights
WITH first_spends AS (
    SELECT s.tx_hash, index, min(height) AS first_spend
    FROM spent_coins s JOIN tx_heights h ON h.tx_hash = s.spender
    GROUP BY ALL
)
SELECT tx_hash, index, address, value, height AS born,
       CASE WHEN first_spend IS NOT NULL THEN greatest(first_spend, height) END AS spent_at
FROM coins JOIN tx_heights USING (tx_hash) LEFT JOIN first_spends USING (tx_hash, index)
WHERE height IS NOT NULL
