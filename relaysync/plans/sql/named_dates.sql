WITH cal AS (SELECT CAST(t AS DATE) AS t, isodow(t) <= 5 AS working FROM generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY) g(t)),
o AS (SELECT lower(rtrim(service_id)) AS k, max(c_date) AS c FROM date_overrides
      WHERE lower(rtrim(tag)) = 'servicedate' AND c_date IS NOT NULL GROUP BY 1),
s AS (
  SELECT s.service_id, s.sync_date,
         coalesce(CAST(o.c AS DATE), s.sync_date + CASE WHEN lower(rtrim(s.service_day)) IS NULL
                  OR lower(rtrim(s.service_day)) IN ('tomorrow', '') THEN 1 ELSE 0 END) AS service_date,
         CASE WHEN s.sync_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
              THEN (SELECT max(t) FROM cal WHERE working AND t < s.sync_date) END AS yesterday
  FROM services s LEFT JOIN o ON lower(rtrim(s.service_id)) = o.k),
d AS (
  SELECT service_id, 'syncDate' AS tag, sync_date AS c_date FROM s
  UNION ALL SELECT service_id, 'serviceDate', service_date FROM s
  UNION ALL SELECT service_id, 'yesterday', yesterday FROM s
  UNION ALL SELECT service_id, 'day before yesterday', (SELECT max(t) FROM cal WHERE working AND t < s.yesterday) FROM s)
SELECT service_id, tag, c_date, CAST(year(c_date) AS INTEGER) AS y, CAST(month(c_date) AS INTEGER) AS m FROM d
