WITH svc AS (SELECT service_id AS svc_id, lower(rtrim(service_id)) AS k, nullif(trim(timezone), '') AS tz FROM services),
st AS (SELECT service_id AS st_id, lower(rtrim(service_id)) AS k, nullif(trim(timezone), '') AS tz FROM service_stores),
z AS (
  SELECT coalesce(svc.k, st.k) AS k, coalesce(svc.svc_id, st.st_id) AS service_id,
         coalesce(st.tz, svc.tz, CASE WHEN svc.k IS NOT NULL THEN 'US/Eastern' END) AS zone,
         svc.k IS NOT NULL AS registered
  FROM svc FULL OUTER JOIN st ON svc.k = st.k),
zv AS (SELECT *, CASE WHEN zone IN (SELECT name FROM pg_timezone_names()) THEN zone END AS okzone FROM z),
bl AS (
  SELECT b.sync_id, b.service_id, b.sync_utc, zv.zone, coalesce(zv.registered, false) AS registered,
         CASE WHEN zv.okzone IS NOT NULL THEN timezone(zv.okzone, timezone('UTC', b.sync_utc)) END AS local_ts
  FROM (SELECT DISTINCT sync_id, service_id, sync_utc FROM sync_batches) b
  LEFT JOIN zv ON lower(rtrim(b.service_id)) = zv.k),
d AS (SELECT DISTINCT lower(rtrim(service_id)) AS k, CAST(local_ts AS DATE) AS d FROM bl
      WHERE registered AND local_ts IS NOT NULL),
span AS (SELECT k, min(d) AS lo, max(d) AS hi FROM d GROUP BY k),
alld AS (SELECT span.k, CAST(g.t AS DATE) AS t FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) g(t)),
miss AS (SELECT a.k, a.t FROM alld a WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.k = a.k AND d.d = a.t))
SELECT s.service_id, m.t AS missing_date,
       CAST((SELECT min(d.d) FROM d WHERE d.k = m.k AND d.d > m.t) - (SELECT max(d.d) FROM d WHERE d.k = m.k AND d.d < m.t) - 1 AS INTEGER) AS gap_days
FROM miss m JOIN services s ON lower(rtrim(s.service_id)) = m.k
WHERE isodow(m.t) <= 5
