SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS day, category AS product_category,
       count(*) AS n_lines, count(DISTINCT order_id) AS nb_orders,
       sum(total_price)::DOUBLE AS total_revenue
FROM timely_new_lines LEFT JOIN stg_products USING (product_id)
GROUP BY ALL
