SELECT grouping(month, customer_country, customer_segment, status)::INT AS rolled_up,
       month, customer_country, customer_segment, status,
       sum(total_amount)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS nb_orders,
       sum(total_amount)::DOUBLE / count(*) AS avg_basket, avg(nb_products) AS avg_products
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM dated_orders)
GROUP BY CUBE (month, customer_country, customer_segment, status)
HAVING count(*) > 0
