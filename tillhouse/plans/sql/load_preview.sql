SELECT COLUMNS(*)::VARCHAR, count(*) OVER () AS n_rows FROM stg_orders ORDER BY ALL LIMIT 5
