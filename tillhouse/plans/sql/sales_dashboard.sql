WITH panels (panel, label, revenue, nb_orders, sort_key) AS (
    SELECT 'total', 'all', sum(total_amount), count(DISTINCT order_id), 0 FROM selected_orders
    UNION ALL
    SELECT 'day', order_date::VARCHAR, sum(total_amount), count(order_id), 0
    FROM selected_orders GROUP BY order_date
    UNION ALL
    SELECT 'status', status, sum(total_amount), count(*), -count(*)
    FROM selected_orders GROUP BY status
    UNION ALL
    SELECT 'country', customer_country, sum(total_amount), count(order_id), -sum(total_amount)
    FROM selected_orders GROUP BY customer_country
    UNION ALL
    SELECT 'segment', customer_segment, sum(total_amount), count(order_id), 0
    FROM selected_orders GROUP BY customer_segment
    UNION ALL
    SELECT 'category', product_category, total_revenue, nb_orders, total_revenue
    FROM mart_revenue_by_category
)
SELECT panel, label,
       row_number() OVER (PARTITION BY panel ORDER BY sort_key, label)::INT AS position,
       revenue::DOUBLE AS revenue, nb_orders
FROM panels
WHERE EXISTS (FROM selected_orders)
