WITH cur AS (SELECT * FROM (SELECT DISTINCT * FROM check_headers) QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY sync_id DESC) = 1),
cal AS (SELECT CAST(t AS DATE) AS t FROM generate_series(DATE '2000-01-01', DATE '2040-12-31', INTERVAL 1 DAY) g(t) WHERE isodow(t) <= 5),
s AS (SELECT service_id, (SELECT max(t) FROM cal WHERE t < services.sync_date) AS report_date FROM services),
d AS (SELECT service_id, business_date, count(*) AS n, sum(total) AS rev FROM cur GROUP BY 1, 2)
SELECT s.service_id, s.report_date,
       CASE WHEN s.report_date IS NOT NULL THEN coalesce(d.n, 0) END AS checks,
       CASE WHEN s.report_date IS NOT NULL THEN CAST(coalesce(d.rev, 0) AS DECIMAL(38,2)) END AS revenue
FROM s LEFT JOIN d ON d.service_id = s.service_id AND d.business_date = s.report_date
