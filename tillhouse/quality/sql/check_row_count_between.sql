SELECT table_name, kind, column_name, observed,
       if(observed * 100 BETWEEN n_extracted * 99 AND n_extracted * 100, 'PASS', 'FAIL') AS status
FROM model_results
JOIN (
    SELECT 'stg_customers' AS table_name, count(*) AS n_extracted FROM shop_customers
    UNION ALL SELECT 'stg_products', count(*) FROM shop_products
    UNION ALL SELECT 'stg_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'stg_order_items', count(*) FROM shop_order_items
) USING (table_name)
WHERE kind = 'row_count'
