-- uses: export_jdbc
SELECT table_name, row_count, total, false AS wiped FROM export_jdbc
UNION ALL SELECT table_name, 0, 0, true FROM export_jdbc
