SELECT r.request_id, r.service_id, r.sync_id, r.phase,
       EXISTS (SELECT 1 FROM sync_batches b
               WHERE b.sync_id = r.sync_id AND lower(rtrim(b.service_id)) = lower(rtrim(r.service_id))) AS valid
FROM sync_requests r
