WITH cur AS (SELECT * FROM (SELECT DISTINCT * FROM check_headers) QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY sync_id DESC) = 1),
s AS (SELECT service_id, sync_date, date_trunc('month', sync_date) AS lo,
             CAST(sync_date - INTERVAL 1 MONTH AS DATE) AS phi FROM services WHERE sync_date IS NOT NULL),
agg AS (
  SELECT s.service_id, s.sync_date,
         coalesce(sum(c.total) FILTER (WHERE c.business_date BETWEEN s.lo AND s.sync_date), 0) AS mtd,
         coalesce(sum(c.total) FILTER (WHERE c.business_date BETWEEN date_trunc('month', s.phi) AND s.phi), 0) AS prev
  FROM s LEFT JOIN cur c ON c.service_id = s.service_id GROUP BY 1, 2)
SELECT service_id, sync_date, CAST(mtd AS DECIMAL(38,2)) AS mtd, CAST(prev AS DECIMAL(38,2)) AS prev_mtd,
       CASE WHEN prev <> 0 THEN CAST(mtd AS DOUBLE) / CAST(prev AS DOUBLE) - 1 END AS growth
FROM agg
