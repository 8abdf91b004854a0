WITH cur AS (SELECT * FROM (SELECT DISTINCT * FROM check_headers) QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY sync_id DESC) = 1)
SELECT service_id, business_date, count(*) AS checks, count(*) FILTER (WHERE closed_at IS NULL) AS open_checks,
       CAST(sum(guests) AS BIGINT) AS guests, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
FROM cur GROUP BY service_id, business_date
