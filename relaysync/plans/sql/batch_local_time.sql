WITH svc AS (SELECT service_id AS svc_id, lower(rtrim(service_id)) AS k, nullif(trim(timezone), '') AS tz FROM services),
st AS (SELECT service_id AS st_id, lower(rtrim(service_id)) AS k, nullif(trim(timezone), '') AS tz FROM service_stores),
z AS (
  SELECT coalesce(svc.k, st.k) AS k, coalesce(svc.svc_id, st.st_id) AS service_id,
         coalesce(st.tz, svc.tz, CASE WHEN svc.k IS NOT NULL THEN 'US/Eastern' END) AS zone,
         CASE WHEN st.tz IS NOT NULL THEN 'store' WHEN svc.tz IS NOT NULL THEN 'service'
              WHEN svc.k IS NOT NULL THEN 'default' END AS source,
         svc.k IS NOT NULL AS registered
  FROM svc FULL OUTER JOIN st ON svc.k = st.k),
zv AS (SELECT *, CASE WHEN zone IN (SELECT name FROM pg_timezone_names()) THEN zone END AS okzone FROM z),
bl AS (
  SELECT b.sync_id, b.service_id, b.sync_utc, zv.zone, coalesce(zv.registered, false) AS registered,
         CASE WHEN zv.okzone IS NOT NULL THEN timezone(zv.okzone, timezone('UTC', b.sync_utc)) END AS local_ts
  FROM (SELECT DISTINCT sync_id, service_id, sync_utc FROM sync_batches) b
  LEFT JOIN zv ON lower(rtrim(b.service_id)) = zv.k)
SELECT sync_id, service_id, zone, local_ts, CAST(local_ts AS DATE) AS local_date FROM bl
