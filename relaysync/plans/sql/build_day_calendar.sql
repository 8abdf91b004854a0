WITH r AS (SELECT least(DATE '2023-01-01', make_date(CAST(year(min(business_date)) AS INTEGER), 1, 1)) AS lo,
             greatest(DATE '2027-01-01', make_date(CAST(year(max(business_date)) AS INTEGER) + 1, 1, 1)) AS hi
      FROM check_headers),
days AS (SELECT CAST(g.t AS DATE) AS t FROM r, generate_series(r.lo, r.hi - INTERVAL 1 DAY, INTERVAL 1 DAY) g(t)),
cal AS (
  SELECT t, CAST(year(t) AS INTEGER) AS y, CAST(month(t) AS INTEGER) AS m, CAST(day(t) AS INTEGER) AS d,
         CAST(weekofyear(t) AS INTEGER) AS w, CAST(quarter(t) AS INTEGER) AS q, CAST(isodow(t) AS INTEGER) AS wd,
         ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(t)] AS mn,
         ['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo'][isodow(t)] AS dn
  FROM days)
SELECT t, y, m, d, w, q, wd, mn, substr(mn, 1, 3) AS smn, dn, substr(dn, 1, 3) AS sdn FROM cal
