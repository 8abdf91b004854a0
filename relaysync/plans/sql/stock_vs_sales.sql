WITH s AS (SELECT * FROM stock_balances WHERE mes IS NOT NULL QUALIFY row_number() OVER (PARTITION BY product_id, warehouse, ano, mes
      ORDER BY sync_id DESC, qty_in DESC NULLS LAST, qty_out DESC NULLS LAST, cost DESC NULLS LAST, service_id DESC) = 1),
o AS (SELECT product_id, ano AS y, mes AS m, sum(qty_out) AS q FROM s GROUP BY ALL),
t AS (SELECT product_id, year(business_date) AS y, month(business_date) AS m, sum(qty) AS q FROM (SELECT DISTINCT * FROM check_lines)
      WHERE NOT voided AND qty IS NOT NULL AND product_id IS NOT NULL AND business_date IS NOT NULL GROUP BY ALL)
SELECT product_id, y, m, coalesce(o.q, 0) AS qty_out, coalesce(t.q, 0) AS qty_sold, coalesce(o.q, 0) - coalesce(t.q, 0) AS gap,
       sum(coalesce(o.q, 0) - coalesce(t.q, 0)) OVER (PARTITION BY product_id ORDER BY y, m) AS running_gap
FROM o FULL JOIN t USING (product_id, y, m)
