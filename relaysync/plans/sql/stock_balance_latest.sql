WITH cs AS (SELECT * FROM stock_balances QUALIFY row_number() OVER (PARTITION BY product_id, warehouse, ano, mes
      ORDER BY sync_id DESC NULLS LAST, qty_in DESC NULLS LAST, qty_out DESC NULLS LAST, cost DESC NULLS LAST, service_id DESC NULLS LAST) = 1)
SELECT *, CAST(qty_in - qty_out AS DECIMAL(19,3)) AS net_qty FROM cs
