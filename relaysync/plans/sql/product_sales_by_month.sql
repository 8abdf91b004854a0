WITH sale AS (SELECT *, qty * unit_price - discount AS amount FROM (SELECT DISTINCT * FROM check_lines) WHERE NOT voided AND qty IS NOT NULL)
SELECT product_id, CAST(year(business_date) AS INTEGER) AS y, CAST(month(business_date) AS INTEGER) AS m,
       CAST(sum(qty) AS DECIMAL(38,3)) AS qty, CAST(sum(amount) AS DECIMAL(38,4)) AS amount, count(*) AS lines
FROM sale WHERE product_id IS NOT NULL AND business_date IS NOT NULL GROUP BY 1, 2, 3
