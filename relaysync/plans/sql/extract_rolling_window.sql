SELECT * FROM check_lines WHERE business_date BETWEEN DATE '2025-06-10' AND DATE '2025-06-15'
