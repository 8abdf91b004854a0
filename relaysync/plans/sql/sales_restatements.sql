WITH v AS (SELECT DISTINCT check_id, sync_id, service_id, business_date, coalesce(total, 0) AS total FROM check_headers),
moves AS (SELECT service_id, business_date, sync_id AS b, 1 AS n, total AS amount FROM v
          UNION ALL
          SELECT service_id, business_date, lead(sync_id) OVER (PARTITION BY check_id ORDER BY sync_id), -1, -total FROM v),
d AS (SELECT service_id, business_date, b AS sync_id, sum(n) AS n, sum(amount) AS amount FROM moves WHERE b IS NOT NULL
      GROUP BY ALL HAVING sum(n) <> 0 OR sum(amount) <> 0)
SELECT service_id, business_date, sync_id, sum(n) OVER w AS checks, sum(amount) OVER w AS revenue, n AS checks_change, amount AS revenue_change
FROM d WINDOW w AS (PARTITION BY service_id, business_date ORDER BY sync_id)
