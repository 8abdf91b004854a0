WITH newest AS (
    SELECT DISTINCT check_id, service_id, business_date, sync_id FROM check_headers
    QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY sync_id DESC) = 1
), found AS (
    SELECT service_id, business_date AS day, check_id, 'lines' AS lacks FROM newest
    WHERE check_id NOT IN (SELECT check_id FROM check_lines)
    UNION
    SELECT b.service_id, l.business_date, l.check_id, 'header' FROM check_lines l JOIN sync_batches b USING (sync_id)
    WHERE l.business_date IS NOT NULL AND l.check_id NOT IN (SELECT check_id FROM check_headers)
), days AS (
    SELECT DISTINCT service_id, day FROM found
), starts AS (
    SELECT service_id, day AS from_date FROM days d
    WHERE NOT EXISTS (SELECT 1 FROM days e WHERE e.service_id = d.service_id AND e.day = d.day - 1)
)
SELECT f.service_id, s.from_date, max(f.day) AS to_date,
    count(DISTINCT f.check_id) FILTER (f.lacks = 'lines') AS without_lines,
    count(DISTINCT f.check_id) FILTER (f.lacks = 'header') AS without_header
FROM found f ASOF JOIN starts s ON s.service_id = f.service_id AND s.from_date <= f.day
GROUP BY f.service_id, s.from_date
