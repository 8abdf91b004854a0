WITH p AS (SELECT rid, sync_id, table_name, comment1, CASE WHEN rtrim(comment1) = '-1' THEN 'full'
     WHEN round(try_cast(trim(comment1) AS DECIMAL(38,10)), 0) > 0 THEN 'window'
     WHEN lower(rtrim(comment2)) = 'last year + ytd' THEN 'years'
     WHEN lower(rtrim(comment2)) = 'last month + mtd' THEN 'months'
     ELSE 'none' END AS policy FROM batch_tables)
SELECT rid, sync_id, table_name, policy,
       CASE WHEN policy = 'window' THEN CAST(round(try_cast(trim(comment1) AS DECIMAL(38,10)), 0) AS INTEGER) END AS days
FROM p
