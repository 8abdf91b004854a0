WITH pb AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id, sync_id
    ORDER BY modified_at DESC NULLS LAST, created_at DESC NULLS LAST, price DESC NULLS LAST,
             name DESC NULLS LAST, unit DESC NULLS LAST, service_id DESC NULLS LAST) = 1),
ch AS (
  SELECT *, lag(sync_id) OVER w IS NULL
            OR lag(name) OVER w IS DISTINCT FROM name OR lag(unit) OVER w IS DISTINCT FROM unit
            OR lag(price) OVER w IS DISTINCT FROM price AS start
  FROM pb WINDOW w AS (PARTITION BY product_id ORDER BY sync_id)),
s AS (SELECT * FROM ch WHERE start)
SELECT product_id, sync_id AS valid_from_sync, lead(sync_id) OVER w AS valid_to_sync, name, unit, price,
       lead(sync_id) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY product_id ORDER BY sync_id)
