-- uses: address_clusters, unspent_coins
WITH winners AS (
    SELECT cluster_id, label, count(DISTINCT address) AS tally
    FROM address_clusters JOIN address_labels USING (address)
    WHERE label IS NOT NULL
    GROUP BY cluster_id, label
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY tally DESC, label) = 1
)
SELECT cluster_id, cluster_size AS addresses, coalesce(sum(value), 0)::BIGINT AS balance,
       label, coalesce(tally, 0) AS votes
FROM address_clusters LEFT JOIN unspent_coins USING (address) LEFT JOIN winners USING (cluster_id)
GROUP BY ALL
