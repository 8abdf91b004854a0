SELECT * FROM (
  SELECT l.*, CASE WHEN product_id IS NULL THEN 'no_product' WHEN qty IS NULL THEN 'no_qty'
                   WHEN business_date IS NULL THEN 'no_date'
                   WHEN NOT EXISTS (SELECT 1 FROM check_headers h WHERE h.check_id = l.check_id) THEN 'orphan' END AS reason
  FROM check_lines l) WHERE reason IS NOT NULL
