WITH cur AS (SELECT * FROM (SELECT DISTINCT * FROM check_headers) QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY sync_id DESC) = 1)
SELECT service_id, CAST(year(business_date) AS INTEGER) AS y, CAST(weekofyear(business_date) AS INTEGER) AS w,
       count(*) AS checks, CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
       min(business_date) AS first_day, max(business_date) AS last_day
FROM cur GROUP BY 1, 2, 3
