SELECT * FROM products
WHERE NOT coalesce(CAST(created_at AS DATE) BETWEEN DATE '2025-06-10' AND DATE '2025-06-15', false)
  AND NOT coalesce(CAST(modified_at AS DATE) BETWEEN DATE '2025-06-10' AND DATE '2025-06-15', false)
