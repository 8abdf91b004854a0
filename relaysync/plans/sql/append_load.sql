SELECT * FROM check_lines
