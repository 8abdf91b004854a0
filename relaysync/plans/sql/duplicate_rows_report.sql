SELECT * , rows - distinct_rows AS extra_copies FROM (
SELECT 'sync_batches' AS table_name, (SELECT count(*) FROM sync_batches) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sync_batches)) AS distinct_rows
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'check_headers', (SELECT count(*) FROM check_headers), (SELECT count(*) FROM (SELECT DISTINCT * FROM check_headers))
UNION ALL SELECT 'check_lines', (SELECT count(*) FROM check_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM check_lines))
UNION ALL SELECT 'stock_balances', (SELECT count(*) FROM stock_balances), (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_balances))
)
