WITH l AS (SELECT sync_id FROM check_lines l WHERE EXISTS (SELECT 1 FROM check_headers h WHERE h.check_id = l.check_id
             AND h.business_date BETWEEN DATE '2025-06-10' AND DATE '2025-06-15')),
h AS (SELECT sync_id FROM check_headers ORDER BY total DESC NULLS LAST, check_id, sync_id LIMIT 5000),
s AS (SELECT sync_id FROM stock_balances b WHERE EXISTS (SELECT 1 FROM products p WHERE p.product_id = b.product_id
      AND CAST(p.modified_at AS DATE) BETWEEN DATE '2025-06-10' AND DATE '2025-06-15'))
SELECT 'check_lines' AS table_name, sync_id, count(*) AS row_count, 'check_id,sync_id,product_id,qty' AS columns FROM l GROUP BY sync_id
UNION ALL SELECT 'check_headers', sync_id, count(*), 'check_id,sync_id,service_id' FROM h GROUP BY sync_id
UNION ALL SELECT 'stock_balances', sync_id, count(*), 'product_id,warehouse,ano,mes,sync_id,service_id,qty_in,qty_out,cost' FROM s GROUP BY sync_id
