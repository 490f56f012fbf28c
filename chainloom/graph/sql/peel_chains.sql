-- uses: coins
WITH RECURSIVE peels AS (
    SELECT * FROM (
        SELECT tx_hash, arg_max(index, value) AS kept, min(value) AS peeled,
               arg_min(address, value) AS payee
        FROM coins GROUP BY tx_hash HAVING count(*) = 2 AND count(DISTINCT value) = 2
    ) JOIN (
        SELECT * FROM (SELECT DISTINCT * FROM stored_inputs)
        QUALIFY count(*) OVER (PARTITION BY tx_hash) = 1
    ) USING (tx_hash)
),
links AS (
    SELECT p.tx_hash, min(n.tx_hash) AS successor
    FROM peels p JOIN peels n ON n.in_hash = p.tx_hash AND n.in_index = p.kept
    GROUP BY p.tx_hash
),
walk (tx_hash, head, step) AS (
    SELECT tx_hash, tx_hash, 1::BIGINT FROM peels WHERE tx_hash NOT IN (SELECT successor FROM links)
    UNION ALL
    SELECT successor, head, step + 1 FROM walk JOIN links USING (tx_hash)
)
SELECT hex(tx_hash) AS tx_hash, hex(w.head) AS head, step,
       count(*) OVER (PARTITION BY w.head) AS chain_length, peeled, payee
FROM walk w JOIN peels USING (tx_hash)
QUALIFY chain_length >= 4
