SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE voided) AS voided,
       count(*) FILTER (WHERE voided) / count(*) AS rate
FROM (SELECT DISTINCT * FROM check_lines) WHERE product_id IS NOT NULL GROUP BY product_id
