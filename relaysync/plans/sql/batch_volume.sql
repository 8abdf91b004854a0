WITH b AS (SELECT DISTINCT sync_id, service_id FROM sync_batches)
SELECT b.sync_id, b.service_id,
       (SELECT count(*) FROM products x WHERE x.sync_id = b.sync_id) AS products_rows,
       (SELECT count(*) FROM check_headers x WHERE x.sync_id = b.sync_id) AS header_rows,
       (SELECT count(*) FROM check_lines x WHERE x.sync_id = b.sync_id) AS line_rows,
       (SELECT count(*) FROM stock_balances x WHERE x.sync_id = b.sync_id) AS balance_rows
FROM b
