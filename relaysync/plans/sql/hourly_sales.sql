WITH cur AS (SELECT * FROM (SELECT DISTINCT * FROM check_headers) QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY sync_id DESC) = 1)
SELECT service_id, business_date, CAST(hour(opened_at) AS INTEGER) AS hour, count(*) AS checks,
       CAST(sum(total) AS DECIMAL(38,2)) AS revenue, CAST(sum(total) AS DOUBLE) / count(total) AS avg_check
FROM cur GROUP BY 1, 2, 3
