WITH s AS (SELECT lower(rtrim(service_id)) AS k, lower(trim(mergedb)) AS mergedb FROM services WHERE trim(mergedb) <> ''),
own AS (SELECT s.mergedb, s.k, p.* FROM products p JOIN s ON s.k = lower(rtrim(p.service_id))
        QUALIFY row_number() OVER (PARTITION BY s.mergedb, p.product_id, s.k ORDER BY p.sync_id DESC, modified_at DESC NULLS LAST,
        created_at DESC NULLS LAST, price DESC NULLS LAST, name DESC NULLS LAST, unit DESC NULLS LAST, service_id DESC) = 1),
best AS (SELECT * FROM own QUALIFY row_number() OVER (PARTITION BY mergedb, product_id ORDER BY sync_id DESC, modified_at DESC NULLS LAST,
        created_at DESC NULLS LAST, price DESC NULLS LAST, name DESC NULLS LAST, unit DESC NULLS LAST, service_id DESC) = 1),
held AS (SELECT mergedb, product_id, count(*) AS services,
         count(DISTINCT concat_ws('|', coalesce('n' || lower(trim(name)), ''), coalesce('u' || lower(trim(unit)), ''), coalesce('p' || price, ''))) AS variants
         FROM own GROUP BY ALL)
SELECT b.mergedb, b.product_id, b.sync_id, b.name, b.unit, b.price, h.services, h.variants
FROM best b JOIN held h USING (mergedb, product_id)
