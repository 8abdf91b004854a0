WITH g AS (SELECT check_id, line_no, sync_id, business_date, product_id, qty, unit_price, discount, voided, note,
                  count(*) AS n
           FROM check_lines GROUP BY ALL)
SELECT check_id, line_no, sum(n) AS rows, count(*) AS distinct_rows,
       CASE WHEN check_id IS NULL OR line_no IS NULL THEN 'null' ELSE 'duplicate' END AS reason
FROM g GROUP BY check_id, line_no
HAVING sum(n) > 1 OR check_id IS NULL OR line_no IS NULL
