-- uses: coins, spent_coins
WITH RECURSIVE taints AS (
    SELECT tx_hash, index, address, value,
           EXISTS (FROM watchlist w WHERE w.address = c.address AND reason = 'flagged') AS flagged,
           0 AS step, 0::DOUBLE AS mixed
    FROM coins c
    UNION ALL
    SELECT tx_hash, index, address, value, flagged, step + 1, coalesce(mean, 0)
    FROM taints
    LEFT JOIN (
        SELECT spender, sum(t.value * if(flagged, 1, mixed)) / sum(t.value) AS mean
        FROM taints t JOIN spent_coins USING (tx_hash, index)
        GROUP BY spender
        HAVING sum(t.value) > 0
    ) ON spender = tx_hash
    WHERE step < 8
)
SELECT hex(t.tx_hash) AS tx_hash, index, address, value, if(flagged, 1, mixed) AS taint,
       NOT EXISTS (FROM spent_coins s WHERE s.tx_hash = t.tx_hash AND s.index = t.index) AS unspent
FROM taints t
WHERE step = 8 AND taint > 0
