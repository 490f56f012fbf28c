-- uses: coins, spent_coins
WITH RECURSIVE edges AS (
    SELECT DISTINCT s.address AS sender, c.address AS recipient
    FROM spent_coins s JOIN coins c ON c.tx_hash = s.spender AND c.address <> s.address
),
nodes AS (
    SELECT address, count(*) OVER () AS n,
           (SELECT count(*) FROM edges WHERE recipient = address) AS in_degree,
           (SELECT count(*) FROM edges WHERE sender = address) AS out_degree
    FROM (SELECT DISTINCT address FROM coins)
),
scores AS (
    SELECT *, 0 AS step, 1 / n AS score FROM nodes
    UNION ALL
    SELECT address, n, in_degree, out_degree, step + 1,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(out_degree = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT recipient, sum(score / out_degree) AS inflow
        FROM scores JOIN edges ON sender = address
        GROUP BY recipient
    ) ON recipient = address
    WHERE step < 20
)
SELECT address, score, in_degree, out_degree FROM scores WHERE step = 20
