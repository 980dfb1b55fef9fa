SELECT * REPLACE (total_amount::DOUBLE AS total_amount), false AS rebuilt
FROM mart_orders_summary
WHERE order_date IS NULL OR order_date NOT BETWEEN DATE '2025-10-01' AND DATE '2026-01-31'
UNION ALL
SELECT order_id, order_date, status, country, segment, count(product_id),
       coalesce(sum(total_price), 0)::DOUBLE, true
FROM current_orders
LEFT JOIN stg_customers USING (customer_id)
LEFT JOIN int_order_items_enriched USING (order_id)
WHERE order_date BETWEEN DATE '2025-10-01' AND DATE '2026-01-31'
GROUP BY ALL
