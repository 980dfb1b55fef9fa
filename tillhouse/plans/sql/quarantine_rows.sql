SELECT * FROM (
    SELECT 'customers' AS table_name, customer_id AS row_id, reasons FROM judged_customers
    UNION ALL SELECT 'products', product_id, reasons FROM judged_products
    UNION ALL SELECT 'orders', order_id, reasons FROM judged_orders
    UNION ALL SELECT 'order_items', item_id, reasons FROM judged_order_items
)
WHERE reasons <> ''
