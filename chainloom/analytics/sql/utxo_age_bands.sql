-- uses: utxo_set
WITH aged AS (SELECT *, (SELECT max(id) FROM stored_blocks) - height AS age FROM utxo_set)
SELECT CASE WHEN age IS NULL THEN -1
            ELSE list_max([s FOR s IN [0, 6, 36, 144, 1008, 4320, 12960, 52560]
                           IF s <= greatest(age, 0)]) END::BIGINT AS band_start,
       count(*) AS coins, sum(value)::BIGINT AS value_total, count(DISTINCT address) AS owners,
       value_total / nullif(sum(value_total) OVER (), 0) AS share
FROM aged
GROUP BY band_start
