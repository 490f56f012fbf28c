-- uses: spent_coins
WITH RECURSIVE reached (tx_hash, hops, origin) AS (
    SELECT spender, 1, address FROM spent_coins
    WHERE address IN (SELECT address FROM watchlist WHERE reason = 'flagged')
    UNION
    SELECT i.tx_hash, hops + 1, origin
    FROM reached r JOIN stored_inputs i ON i.in_hash = r.tx_hash
    WHERE hops < 6
)
SELECT hex(tx_hash) AS tx_hash, hops, origin FROM reached
QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY hops, origin) = 1
