WITH p AS (
  SELECT upper(trim(table_name)) AS table_name, sync_id, CASE WHEN rtrim(comment1) = '-1' THEN 'full'
     WHEN round(try_cast(trim(comment1) AS DECIMAL(38,10)), 0) > 0 THEN 'window'
     WHEN lower(rtrim(comment2)) = 'last year + ytd' THEN 'years'
     WHEN lower(rtrim(comment2)) = 'last month + mtd' THEN 'months'
     ELSE 'none' END AS policy,
         round(try_cast(trim(comment1) AS DECIMAL(38,10)), 0) AS n
  FROM batch_tables)
SELECT table_name, policy, count(DISTINCT sync_id) AS batches, count(*) AS rows,
       CAST(min(CASE WHEN policy = 'window' THEN n END) AS INTEGER) AS min_days,
       CAST(max(CASE WHEN policy = 'window' THEN n END) AS INTEGER) AS max_days
FROM p GROUP BY table_name, policy
