WITH cur AS (SELECT * FROM (SELECT DISTINCT * FROM check_headers) QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY sync_id DESC) = 1),
lab AS (SELECT upper(trim(code)) AS c, eq1 FROM code_map WHERE code_type = 'PAY' AND code IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY upper(trim(code)) ORDER BY code, eq1) = 1),
g AS (SELECT service_id, upper(trim(payment_code)) AS code, count(*) AS checks, sum(total) AS rev FROM cur GROUP BY 1, 2)
SELECT g.service_id, g.code, lab.eq1 AS label, g.checks, CAST(g.rev AS DECIMAL(38,2)) AS revenue,
       CASE WHEN sum(g.rev) OVER (PARTITION BY g.service_id) <> 0
            THEN CAST(g.rev AS DOUBLE) / CAST(sum(g.rev) OVER (PARTITION BY g.service_id) AS DOUBLE) END AS share
FROM g LEFT JOIN lab ON lab.c = g.code
