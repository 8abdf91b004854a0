SELECT service_id, lower(rtrim(tag)) AS tag, max(c_date) AS c_date,
       count(DISTINCT tag) AS spellings, count(*) AS rows
FROM date_overrides GROUP BY service_id, lower(rtrim(tag))
