WITH n AS (SELECT s.service_id, max(l.load_utc) AS load_utc FROM services s JOIN load_history l
           ON contains(lower(l.file_name), lower(s.service_id)) GROUP BY s.service_id),
z AS (SELECT service_id, coalesce(nullif(trim(timezone), ''), 'US/Eastern') AS zone FROM services),
loc AS (SELECT z.service_id,
               CASE WHEN z.zone IN (SELECT name FROM pg_timezone_names()) AND n.load_utc IS NOT NULL
                    THEN timezone(z.zone, timezone('UTC', n.load_utc)) END AS local_ts
        FROM z LEFT JOIN n ON n.service_id = z.service_id),
o AS (SELECT lower(rtrim(service_id)) AS k, max(c_date) AS c FROM date_overrides
      WHERE lower(rtrim(tag)) = 'syncdate' AND c_date IS NOT NULL GROUP BY 1)
SELECT loc.service_id, coalesce(CAST(o.c AS DATE), CAST(loc.local_ts AS DATE)) AS sync_date
FROM loc LEFT JOIN o ON lower(rtrim(loc.service_id)) = o.k
