WITH d AS (
  SELECT 'products' AS t, sync_id, product_id IS NULL AS bad, true AS keyed, CAST(product_id AS VARCHAR) AS k FROM products
  UNION ALL SELECT 'check_headers', sync_id, check_id IS NULL, true, CAST(check_id AS VARCHAR) FROM check_headers
  UNION ALL SELECT 'stock_balances', sync_id, product_id IS NULL OR warehouse IS NULL OR ano IS NULL OR mes IS NULL, true,
                   concat_ws('|', product_id, ano, mes, warehouse) FROM stock_balances
  UNION ALL SELECT 'check_lines', sync_id, false, false, NULL FROM check_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY t, keyed, bad, k ORDER BY sync_id DESC) AS nth FROM d)
SELECT t AS table_name, sync_id, count(*) AS delivered, count(*) FILTER (bad) AS refused,
       count(*) FILTER (NOT bad AND (NOT keyed OR nth = 1)) AS "current"
FROM r GROUP BY ALL
