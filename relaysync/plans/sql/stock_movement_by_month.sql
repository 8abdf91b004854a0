WITH cs AS (SELECT * FROM stock_balances QUALIFY row_number() OVER (PARTITION BY product_id, warehouse, ano, mes
      ORDER BY sync_id DESC NULLS LAST, qty_in DESC NULLS LAST, qty_out DESC NULLS LAST, cost DESC NULLS LAST, service_id DESC NULLS LAST) = 1)
SELECT warehouse, ano, mes, count(DISTINCT product_id) AS products, CAST(sum(qty_in) AS DECIMAL(38,3)) AS qty_in,
       CAST(sum(qty_out) AS DECIMAL(38,3)) AS qty_out, CAST(sum(cost) AS DECIMAL(38,4)) AS cost
FROM cs WHERE mes IS NOT NULL GROUP BY 1, 2, 3
