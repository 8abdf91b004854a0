WITH o AS (SELECT lower(rtrim(service_id)) AS k, max(c_date) AS c FROM date_overrides
           WHERE lower(rtrim(tag)) = 'servicedate' AND c_date IS NOT NULL GROUP BY 1)
SELECT s.service_id,
       coalesce(CAST(o.c AS DATE),
                s.sync_date + CASE WHEN lower(rtrim(s.service_day)) IS NULL
                                     OR lower(rtrim(s.service_day)) IN ('tomorrow', '') THEN 1 ELSE 0 END) AS service_date
FROM services s LEFT JOIN o ON lower(rtrim(s.service_id)) = o.k
