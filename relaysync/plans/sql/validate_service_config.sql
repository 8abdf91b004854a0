WITH st AS (SELECT lower(rtrim(service_id)) AS k, nullif(trim(timezone), '') AS tz FROM service_stores),
s AS (
  SELECT s.service_id, coalesce(st.tz, nullif(trim(s.timezone), ''), 'US/Eastern') AS zone,
         lower(rtrim(s.service_day)) AS rule
  FROM services s LEFT JOIN st ON lower(rtrim(s.service_id)) = st.k)
SELECT service_id, zone, zone IN (SELECT name FROM pg_timezone_names()) AS zone_ok,
       CASE WHEN rule IS NULL OR rule IN ('tomorrow', '') THEN 'tomorrow' ELSE 'today' END AS rule,
       rule IS NULL OR rule IN ('', 'today', 'tomorrow') AS rule_known
FROM s
