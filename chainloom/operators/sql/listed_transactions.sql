-- Each entry of each summary's list, with its reply if one came.
-- uses: first_summaries, first_tx_replies
WITH entries AS (
    SELECT height, hash AS block_hash, size AS blksize, fetched_at AS listed_at,
           (generate_subscripts(txids, 1) - 1)::INT AS tx_pos, unnest(txids) AS txid
    FROM first_summaries
)
SELECT * FROM entries LEFT JOIN first_tx_replies USING (block_hash, txid)
