SELECT l.file_name, l.load_utc FROM load_history l
WHERE NOT EXISTS (SELECT 1 FROM services s WHERE contains(lower(l.file_name), lower(s.service_id)))
