WITH m AS (
  SELECT s.service_id, l.file_name, l.load_utc,
         row_number() OVER (PARTITION BY s.service_id ORDER BY l.load_utc DESC, l.file_name ASC) AS rn
  FROM services s JOIN load_history l ON contains(lower(l.file_name), lower(s.service_id)))
SELECT s.service_id, m.file_name, m.load_utc
FROM services s LEFT JOIN m ON m.service_id = s.service_id AND m.rn = 1
