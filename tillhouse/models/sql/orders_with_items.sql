SELECT o.order_id, order_date, status, customer_country, customer_segment,
       l.order_id IS NOT NULL AS has_line, product_id, product_category, quantity,
       total_price::DOUBLE AS total_price
FROM int_orders_enriched o LEFT JOIN int_order_items_enriched l ON l.order_id = o.order_id
