-- uses: export_jdbc, account_balances, write_range_partitioned
SELECT table_name, row_count, total, parts::INT AS parts, indexed_columns
FROM export_jdbc
JOIN (
    VALUES ('blocks', 0, 'id'),
           ('trxs', (SELECT count(*) FROM write_range_partitioned), 'hash'),
           ('outputs', 8, 'address,tx_hash'),
           ('inputs', 8, 'in_hash,tx_hash'),
           ('spent', 8, 'address')
) AS layouts (table_name, parts, indexed_columns) USING (table_name)
UNION ALL SELECT 'accounts', count(*), coalesce(sum(value), 0)::BIGINT, 0, '' FROM account_balances
