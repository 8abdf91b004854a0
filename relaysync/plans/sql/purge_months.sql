SELECT * FROM stock_balances WHERE NOT coalesce((ano = 2025 AND mes = 1) OR (ano = 2024 AND mes = 12), false)
