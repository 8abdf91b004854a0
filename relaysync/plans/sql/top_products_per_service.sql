WITH sale AS (SELECT *, qty * unit_price - discount AS amount FROM (SELECT DISTINCT * FROM check_lines) WHERE NOT voided AND qty IS NOT NULL),
owner AS (SELECT check_id, min(service_id) AS service_id FROM check_headers GROUP BY check_id),
per AS (SELECT o.service_id, s.product_id, sum(s.amount) AS amt FROM sale s JOIN owner o USING (check_id)
        WHERE s.product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY amt DESC, product_id ASC) AS rank FROM per)
SELECT service_id, CAST(rank AS INTEGER) AS rank, product_id, CAST(amt AS DECIMAL(38,4)) AS amount FROM r WHERE rank <= 10
