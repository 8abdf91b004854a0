SELECT 'check_headers' AS table_name, count(*) AS row_count, 11 AS column_count FROM check_headers
WHERE business_date BETWEEN DATE '2025-06-10' AND DATE '2025-06-15'
UNION ALL SELECT 'check_lines', count(*), 4 FROM check_lines
UNION ALL SELECT 'products', count(*), 8 FROM products
