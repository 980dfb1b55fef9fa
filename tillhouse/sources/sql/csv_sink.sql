SELECT 'products' AS table_name, concat_ws('|', *COLUMNS(*)) AS record
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM shop_products)
UNION ALL
SELECT 'orders', concat_ws('|', *COLUMNS(*))
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM shop_orders)
UNION ALL
SELECT 'order_items', concat_ws('|', *COLUMNS(*))
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM shop_order_items)
