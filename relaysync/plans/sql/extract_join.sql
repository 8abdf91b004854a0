SELECT * FROM check_lines l WHERE EXISTS (
  SELECT 1 FROM check_headers h WHERE h.check_id = l.check_id
    AND h.business_date BETWEEN DATE '2025-06-10' AND DATE '2025-06-15')
