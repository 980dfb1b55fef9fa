SELECT customer_country, sum(total_amount)::DOUBLE AS revenue, count(order_id) AS nb_orders,
       row_number() OVER (ORDER BY sum(total_amount) DESC, customer_country)::INT AS position
FROM dated_orders
GROUP BY customer_country
