WITH used AS (
    SELECT * FROM shop_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
spans AS (
    SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM used GROUP BY ALL
),
spending AS (
    SELECT customer_id, count(*) AS nb_orders, coalesce(sum(amount), 0) AS spent
    FROM (SELECT DISTINCT customer_id, order_id FROM used) LEFT JOIN order_amounts USING (order_id)
    GROUP BY ALL
)
SELECT spans.*, (max(last_order_date) OVER () - last_order_date)::INT AS recency_days, nb_orders,
       spent::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY spent DESC) - 1) // count(*) OVER ())::INT AS tier
FROM spans JOIN spending USING (customer_id)
