WITH cal AS (SELECT CAST(t AS DATE) AS t, isodow(t) <= 5 AS working FROM generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY) g(t)),
a AS (SELECT DISTINCT business_date AS anchor FROM check_headers WHERE business_date IS NOT NULL),
y AS (SELECT anchor, CASE WHEN anchor BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
                          THEN (SELECT max(t) FROM cal WHERE working AND t < anchor) END AS yesterday FROM a)
SELECT anchor, yesterday, (SELECT max(t) FROM cal WHERE working AND t < yesterday) AS day_before_yesterday FROM y
