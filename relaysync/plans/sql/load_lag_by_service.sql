WITH b AS (SELECT DISTINCT sync_id, service_id, sync_utc FROM sync_batches),
m AS (
  SELECT b.service_id, CAST(trunc((epoch_us(l.load_utc) - epoch_us(b.sync_utc)) / 1000000) AS BIGINT) AS lag
  FROM load_history l JOIN b ON contains(lower(l.file_name), lower(b.service_id))
   AND contains(l.file_name, '/' || CAST(b.sync_id AS VARCHAR) || '/'))
SELECT service_id, count(*) AS files, avg(lag) AS avg_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 3600) AS late_files
FROM m GROUP BY service_id
