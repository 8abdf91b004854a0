SELECT * FROM products WHERE sync_id = (SELECT max(sync_id) FROM products)
