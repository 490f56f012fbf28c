-- uses: stored_pairs
SELECT 'blocks' AS table_name, count(*) AS row_count, coalesce(sum(blksize), 0)::BIGINT AS total,
       count(DISTINCT hash) AS hash_count
FROM stored_blocks
UNION ALL SELECT 'trxs', count(*), coalesce(sum(outs), 0)::BIGINT, count(DISTINCT hash)
FROM stored_trxs
UNION ALL SELECT 'outputs', count(*), coalesce(sum(value), 0)::BIGINT, count(DISTINCT tx_hash)
FROM stored_outputs
UNION ALL SELECT 'inputs', count(*), coalesce(sum(in_index), 0)::BIGINT, count(DISTINCT tx_hash)
FROM stored_inputs
UNION ALL SELECT 'spent', count(*), coalesce(sum(value), 0)::BIGINT, count(DISTINCT tx_hash)
FROM stored_pairs
