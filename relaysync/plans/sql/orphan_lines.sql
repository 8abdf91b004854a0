SELECT check_id, count(*) AS lines, min(business_date) AS first_date, max(business_date) AS last_date
FROM check_lines l
WHERE NOT EXISTS (SELECT 1 FROM check_headers h WHERE h.check_id = l.check_id)
GROUP BY check_id
