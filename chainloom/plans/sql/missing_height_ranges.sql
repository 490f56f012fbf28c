-- uses: heights_missing_from_feed_tip, sound_deliveries
SELECT min(height) AS first_height, max(height) AS last_height, count(*) AS missing,
       count(*) FILTER (height IN (SELECT height FROM sound_deliveries)) AS available
FROM (
    SELECT height, height - row_number() OVER (ORDER BY height) AS run
    FROM heights_missing_from_feed_tip
)
GROUP BY run
