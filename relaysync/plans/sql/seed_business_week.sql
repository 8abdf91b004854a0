SELECT s.service_id, CAST(w.wd AS INTEGER) AS wd, w.wd <= 5 AS business
FROM services s CROSS JOIN (SELECT unnest(range(1, 8)) AS wd) w
