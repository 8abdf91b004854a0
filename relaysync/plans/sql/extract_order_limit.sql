SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, check_id ASC, sync_id ASC) AS INTEGER) AS rank, *
FROM check_headers ORDER BY total DESC NULLS LAST, check_id ASC, sync_id ASC LIMIT 100
