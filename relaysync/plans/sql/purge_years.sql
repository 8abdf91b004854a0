SELECT * FROM stock_balances WHERE NOT coalesce(ano >= 2024, false)
