WITH b AS (SELECT DISTINCT * FROM sync_batches),
q AS (SELECT b.sync_id, min(requested_utc) FILTER (phase = 'initial') AS started_utc, max(requested_utc) FILTER (phase = 'final') AS finished_utc
      FROM b JOIN sync_requests r ON r.sync_id = b.sync_id AND lower(rtrim(r.service_id)) = lower(rtrim(b.service_id)) GROUP BY ALL),
f AS (SELECT b.sync_id, load_utc, upper(string_split(string_split(file_name, '/')[-1], '.')[1]) AS t
      FROM b JOIN load_history h ON contains(h.file_name, '/' || b.sync_id || '/') AND contains(lower(h.file_name), lower(b.service_id))),
c AS (SELECT f.sync_id, count(*) AS files, count(*) FILTER (load_utc > finished_utc) AS late FROM f LEFT JOIN q USING (sync_id) GROUP BY ALL),
m AS (SELECT sync_id, list(t ORDER BY t) AS missing FROM (
        SELECT DISTINCT sync_id, upper(trim(table_name)) AS t FROM batch_tables WHERE trim(table_name) <> ''
        EXCEPT SELECT sync_id, t FROM f) GROUP BY ALL)
SELECT b.sync_id, b.service_id, q.started_utc, q.finished_utc, coalesce(c.files, 0) AS files, coalesce(c.late, 0) AS files_after_final,
       coalesce(m.missing, []) AS missing_tables
FROM b LEFT JOIN q USING (sync_id) LEFT JOIN c USING (sync_id) LEFT JOIN m USING (sync_id)
