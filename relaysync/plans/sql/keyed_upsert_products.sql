SELECT * FROM (SELECT DISTINCT * FROM products) QUALIFY row_number() OVER (PARTITION BY product_id
  ORDER BY sync_id DESC NULLS LAST, modified_at DESC NULLS LAST, created_at DESC NULLS LAST, price DESC NULLS LAST,
           name DESC NULLS LAST, unit DESC NULLS LAST, service_id DESC NULLS LAST) = 1
