SELECT * REPLACE (total_amount::DOUBLE AS total_amount)
FROM mart_orders_summary
WHERE order_date BETWEEN DATE '2024-03-01' AND DATE '2025-10-31'
