-- uses: coins
WITH best AS (
    SELECT tx_hash AS hash, value AS denomination, count(DISTINCT address) AS participants
    FROM coins WHERE value > 0 GROUP BY tx_hash, value
    QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY participants DESC, value DESC) = 1
)
SELECT * FROM (
    SELECT hex(hash) AS tx_hash, denomination, participants,
           (SELECT count(DISTINCT index) FROM stored_inputs i WHERE i.tx_hash = hash)
               AS input_count,
           (SELECT count(*) FROM coins c WHERE c.tx_hash = hash) AS coins
    FROM best
)
WHERE participants >= 3 AND input_count >= participants
