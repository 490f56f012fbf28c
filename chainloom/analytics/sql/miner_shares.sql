-- uses: coins
WITH mined AS (
    SELECT id, coalesce(first(address ORDER BY value DESC, index), '(unknown)') AS miner,
           sum(value) AS paid
    FROM stored_blocks LEFT JOIN coins ON tx_hash = coinbase
    GROUP BY id
)
SELECT floor(id / 144)::BIGINT AS period, miner, count(*) AS block_count,
       coalesce(sum(paid), 0)::BIGINT AS reward,
       block_count / sum(block_count) OVER (PARTITION BY period) AS share
FROM mined
GROUP BY period, miner
