WITH b AS (SELECT max(sync_id) AS b FROM check_headers),
delta AS (SELECT * FROM check_headers WHERE sync_id = (SELECT b FROM b)),
a AS (SELECT max(business_date) AS d FROM delta),
tgt AS (SELECT * FROM check_headers WHERE sync_id < (SELECT b FROM b))
SELECT * FROM tgt
WHERE NOT coalesce(CAST(opened_at AS DATE) BETWEEN (SELECT d FROM a) - 5 AND (SELECT d FROM a), false)
  AND NOT coalesce(CAST(modified_at AS DATE) BETWEEN (SELECT d FROM a) - 5 AND (SELECT d FROM a), false)
  AND check_id NOT IN (SELECT check_id FROM delta)
UNION ALL SELECT DISTINCT * FROM delta
