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
  LEFT JOIN zv ON lower(rtrim(b.service_id)) = zv.k), o AS (
  SELECT r.*, bl.local_ts AS lts,
         EXISTS (SELECT 1 FROM sync_batches b WHERE b.sync_id = r.sync_id
                 AND lower(rtrim(b.service_id)) = lower(rtrim(r.service_id))) AS valid
  FROM sync_requests r LEFT JOIN bl ON bl.sync_id = r.sync_id),
os AS (SELECT *, CASE WHEN NOT valid THEN 'rejected' WHEN lts IS NULL THEN 'no_local_date' ELSE 'ok' END AS status FROM o),
ok AS (SELECT lower(rtrim(service_id)) AS k, sync_id, lts FROM os WHERE phase = 'final' AND status = 'ok'),
s AS (SELECT *, lower(rtrim(service_id)) AS k FROM services),
best AS (
  SELECT s.k, ok.sync_id, ok.lts,
         row_number() OVER (PARTITION BY s.k ORDER BY ok.sync_id DESC) AS rn
  FROM s JOIN ok ON ok.k = s.k AND ok.sync_id > coalesce(s.last_sync_id, 0))
SELECT s.service_id,
       coalesce(best.sync_id, s.last_sync_id) AS last_sync_id,
       CASE WHEN best.sync_id IS NOT NULL THEN best.lts ELSE s.last_local_ts END AS last_local_ts,
       CASE WHEN best.sync_id IS NOT NULL THEN CAST(best.lts AS DATE) ELSE s.sync_date END AS sync_date,
       s.timezone, s.service_day
FROM s LEFT JOIN best ON best.k = s.k AND best.rn = 1
