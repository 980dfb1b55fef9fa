SELECT 'mart_orders_summary' AS model, 'marts' AS layer, count(*) AS n_rows,
       coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM mart_orders_summary
UNION ALL
SELECT 'mart_revenue_by_category', 'marts', count(*), coalesce(sum(total_revenue), 0)::DOUBLE
FROM mart_revenue_by_category
UNION ALL
SELECT 'int_order_items_enriched', 'intermediate', count(*), coalesce(sum(total_price), 0)::DOUBLE
FROM int_order_items_enriched
UNION ALL SELECT 'int_orders_enriched', 'intermediate', count(*), NULL FROM int_orders_enriched
UNION ALL SELECT 'stg_customers', 'staging', count(*), NULL FROM stg_customers
UNION ALL SELECT 'stg_products', 'staging', count(*), NULL FROM stg_products
UNION ALL SELECT 'stg_orders', 'staging', count(*), NULL FROM stg_orders
UNION ALL SELECT 'stg_order_items', 'staging', count(*), NULL FROM stg_order_items
