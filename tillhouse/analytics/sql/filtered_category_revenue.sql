SELECT product_category, count(DISTINCT order_id) AS nb_orders,
       sum(total_price)::DOUBLE AS total_revenue
FROM int_order_items_enriched SEMI JOIN selected_orders USING (order_id)
GROUP BY ALL
