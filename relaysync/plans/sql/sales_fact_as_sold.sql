WITH cur AS (SELECT * FROM check_headers QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY sync_id DESC) = 1),
lab AS (SELECT upper(rtrim(code)) AS c, eq1 FROM code_map WHERE code_type = 'PAY' AND code IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY upper(rtrim(code)) ORDER BY code, eq1, eq2, order1) = 1),
ver AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id, sync_id ORDER BY modified_at DESC NULLS LAST,
        created_at DESC NULLS LAST, price DESC NULLS LAST, name DESC NULLS LAST, unit DESC NULLS LAST, service_id DESC) = 1),
l AS (SELECT DISTINCT * FROM check_lines WHERE NOT voided AND qty IS NOT NULL)
SELECT l.check_id, l.line_no, l.sync_id, c.service_id, c.business_date, isodow(c.business_date) <= 5 AS working_day,
       lab.eq1 AS payment_label, l.product_id, p.name AS product_name, p.price AS list_price, l.qty,
       CAST(l.qty * l.unit_price - l.discount AS DECIMAL(38,7)) AS amount
FROM l JOIN cur c ON c.check_id = l.check_id LEFT JOIN lab ON lab.c = upper(rtrim(c.payment_code))
ASOF LEFT JOIN ver p ON p.product_id = l.product_id AND l.sync_id >= p.sync_id
