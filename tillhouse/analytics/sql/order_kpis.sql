SELECT scope, sum(total_amount)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS nb_orders,
       sum(total_amount)::DOUBLE / count(*) AS avg_basket, avg(nb_products) AS avg_products,
       count(customer_country) AS nb_orders_with_country
FROM (
    SELECT 'default' AS scope, * FROM dated_orders
    UNION ALL SELECT 'selected', * FROM selected_orders
)
GROUP BY scope
