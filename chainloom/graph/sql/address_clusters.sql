-- uses: coins, spent_coins
WITH RECURSIVE names (address, name) USING KEY (address) AS (
    SELECT DISTINCT address, address FROM coins
    UNION ALL
    SELECT s.address, min(offer.name)
    FROM (
        SELECT spender, min(name) AS name FROM names JOIN spent_coins USING (address) GROUP BY ALL
    ) offer
    JOIN spent_coins s USING (spender)
    JOIN recurring.names so_far ON so_far.address = s.address AND offer.name < so_far.name
    GROUP BY s.address
)
SELECT address, name AS cluster_id, count(*) OVER (PARTITION BY name) AS cluster_size FROM names
