SELECT check_id, line_no, product_id, qty FROM check_lines
