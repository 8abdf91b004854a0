WITH cur AS (SELECT * FROM (SELECT DISTINCT * FROM check_headers) QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY sync_id DESC) = 1)
SELECT CAST(year(business_date) AS INTEGER) AS y, CAST(month(business_date) AS INTEGER) AS m,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(business_date)] AS mn,
       count(*) AS checks, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
FROM cur WHERE isodow(business_date) <= 5 GROUP BY 1, 2, 3
