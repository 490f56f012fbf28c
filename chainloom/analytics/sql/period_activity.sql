-- uses: coins, spent_coins, tx_heights
WITH touches AS (
    SELECT period, address, value FROM coins JOIN tx_heights USING (tx_hash)
    UNION ALL
    SELECT period, address, 0 FROM spent_coins JOIN tx_heights h ON h.tx_hash = spender
),
owners AS (
    SELECT period, sum(value) AS volume, count(DISTINCT address) AS active,
           count(DISTINCT address) FILTER (period = debut) AS fresh
    FROM (SELECT *, min(period) OVER (PARTITION BY address) AS debut FROM touches)
    GROUP BY period
),
txs AS (
    SELECT period, count(*) AS tx_count FROM tx_heights WHERE period IS NOT NULL GROUP BY period
)
SELECT period, tx_count, coalesce(volume, 0)::BIGINT AS volume,
       coalesce(active, 0) AS active_addresses, coalesce(fresh, 0) AS new_addresses,
       (sum(tx_count) OVER (ORDER BY period RANGE 6 PRECEDING))::BIGINT AS week_tx_count
FROM txs LEFT JOIN owners USING (period)
