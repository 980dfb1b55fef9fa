SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY value)::INT AS position, value
FROM (
    SELECT 'customer_country' AS facet, customer_country AS value FROM mart_orders_summary
    UNION SELECT 'customer_segment', customer_segment FROM mart_orders_summary
    UNION SELECT 'status', status FROM mart_orders_summary
    UNION SELECT 'date_min', min(order_date)::VARCHAR FROM mart_orders_summary
    UNION SELECT 'date_max', max(order_date)::VARCHAR FROM mart_orders_summary
)
