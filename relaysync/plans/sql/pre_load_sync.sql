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
init AS (SELECT * FROM os WHERE phase = 'initial'),
bt AS (SELECT rid, sync_id, table_name, CASE WHEN rtrim(comment1) = '-1' THEN 'full'
     WHEN round(try_cast(trim(comment1) AS DECIMAL(38,10)), 0) > 0 THEN 'window'
     WHEN lower(rtrim(comment2)) = 'last year + ytd' THEN 'years'
     WHEN lower(rtrim(comment2)) = 'last month + mtd' THEN 'months'
     ELSE 'none' END AS policy,
              CAST(coalesce(round(try_cast(trim(comment1) AS DECIMAL(38,10)), 0), 0) AS INTEGER) AS n
       FROM batch_tables)
SELECT i.request_id, bt.rid, i.sync_id, i.service_id, i.status,
       CASE WHEN i.status = 'ok' THEN CAST(i.lts AS DATE) END AS local_date, bt.table_name,
       CASE WHEN i.status = 'ok' AND bt.rid IS NOT NULL THEN
         CASE bt.policy WHEN 'full' THEN 'truncate' WHEN 'window' THEN 'purge_days'
                        WHEN 'years' THEN 'purge_years' WHEN 'months' THEN 'purge_months' ELSE 'none' END END AS action,
       CASE WHEN i.status = 'ok' AND bt.policy = 'window' THEN bt.n END AS days
FROM init i LEFT JOIN bt ON bt.sync_id = i.sync_id AND i.status <> 'rejected'
