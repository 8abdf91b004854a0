WITH cur AS (SELECT * FROM (SELECT DISTINCT * FROM check_headers) QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY sync_id DESC) = 1), sale AS (SELECT *, qty * unit_price - discount AS amount FROM (SELECT DISTINCT * FROM check_lines) WHERE NOT voided AND qty IS NOT NULL),
la AS (SELECT check_id, sum(amount) AS amt FROM sale GROUP BY check_id)
SELECT c.check_id, c.service_id, c.total, CAST(coalesce(la.amt, 0) AS DECIMAL(38,4)) AS lines_amount,
       CAST(c.total - round(coalesce(la.amt, 0), 2) AS DECIMAL(38,2)) AS diff
FROM cur c LEFT JOIN la USING (check_id)
WHERE c.total IS NULL OR c.total <> round(coalesce(la.amt, 0), 2)
