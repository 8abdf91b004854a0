WITH n AS (SELECT s.service_id, max(l.load_utc) AS load_utc FROM services s JOIN load_history l
           ON contains(lower(l.file_name), lower(s.service_id)) GROUP BY s.service_id),
z AS (SELECT service_id, coalesce(nullif(trim(timezone), ''), 'US/Eastern') AS zone FROM services),
loc AS (SELECT z.service_id,
               CASE WHEN z.zone IN (SELECT name FROM pg_timezone_names()) AND n.load_utc IS NOT NULL
                    THEN timezone(z.zone, timezone('UTC', n.load_utc)) END AS local_ts
        FROM z LEFT JOIN n ON n.service_id = z.service_id),
o AS (SELECT lower(rtrim(service_id)) AS k, max(c_date) AS c FROM date_overrides
      WHERE lower(rtrim(tag)) = 'syncdate' AND c_date IS NOT NULL GROUP BY 1),
ld AS (SELECT loc.service_id, coalesce(CAST(o.c AS DATE), CAST(loc.local_ts AS DATE)) AS d
       FROM loc LEFT JOIN o ON lower(rtrim(loc.service_id)) = o.k),
reg AS (SELECT DISTINCT sync_id, lower(rtrim(service_id)) AS k FROM sync_batches),
b AS (SELECT s.service_id, max(reg.sync_id) AS newest, count(*) FILTER (WHERE reg.sync_id > coalesce(s.last_sync_id, 0)) AS behind
      FROM services s JOIN reg ON reg.k = lower(rtrim(s.service_id)) GROUP BY s.service_id)
SELECT s.service_id, s.sync_date AS stored_sync_date, ld.d AS load_sync_date,
       CAST(ld.d - s.sync_date AS INTEGER) AS days_behind, s.last_sync_id AS stored_last_sync_id,
       b.newest AS newest_batch_id, coalesce(b.behind, 0) AS batches_behind,
       coalesce(ld.d - s.sync_date > 0, false) OR coalesce(b.behind, 0) > 0 AS drifting
FROM services s LEFT JOIN ld ON ld.service_id = s.service_id LEFT JOIN b ON b.service_id = s.service_id
