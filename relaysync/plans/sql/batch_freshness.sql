WITH b AS (SELECT lower(rtrim(service_id)) AS k, max(sync_id) AS last_sync_id, max(sync_utc) AS last_sync_utc,
                  count(DISTINCT sync_id) AS batches FROM sync_batches GROUP BY 1)
SELECT s.service_id, b.last_sync_id, b.last_sync_utc, coalesce(b.batches, 0) AS batches,
       CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(b.last_sync_utc)) / 1000000 / 3600) AS BIGINT) AS hours_since,
       floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(b.last_sync_utc)) / 1000000 / 3600) > 24 AS stale
FROM services s LEFT JOIN b ON b.k = lower(rtrim(s.service_id))
