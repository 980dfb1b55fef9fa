SELECT min(order_date) AS date_min, max(order_date) AS date_max FROM mart_orders_summary
