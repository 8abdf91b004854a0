SELECT * FROM check_lines l
WHERE NOT EXISTS (
  SELECT 1 FROM check_headers h WHERE h.check_id = l.check_id
    AND (CAST(h.opened_at AS DATE) BETWEEN DATE '2025-06-10' AND DATE '2025-06-15'
         OR CAST(h.modified_at AS DATE) BETWEEN DATE '2025-06-10' AND DATE '2025-06-15'))
