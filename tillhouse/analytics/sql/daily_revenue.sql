SELECT order_date, sum(total_amount)::DOUBLE AS revenue, count(order_id) AS nb,
       row_number() OVER (ORDER BY order_date)::INT AS position
FROM dated_orders
GROUP BY order_date
