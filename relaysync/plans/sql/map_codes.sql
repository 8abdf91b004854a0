WITH lab AS (SELECT upper(rtrim(code)) AS c, eq1, eq2, order1 FROM code_map WHERE code_type = 'PAY' AND code IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY upper(rtrim(code)) ORDER BY code, eq1, eq2, order1) = 1)
SELECT h.check_id, h.sync_id, h.payment_code, lab.eq1, lab.eq2, lab.order1
FROM check_headers h LEFT JOIN lab ON lab.c = upper(rtrim(h.payment_code))
