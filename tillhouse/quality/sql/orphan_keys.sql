SELECT *, count(*) AS n_rows
FROM (
    SELECT 'order_without_customer' AS relation, customer_id AS key_value
    FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'line_without_order', order_id FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'line_without_product', product_id
    FROM stg_order_items ANTI JOIN stg_products USING (product_id)
    UNION ALL
    SELECT 'order_without_lines', order_id
    FROM stg_orders ANTI JOIN stg_order_items USING (order_id)
)
GROUP BY ALL
