SELECT customer_segment, unnest(['revenue', 'nb_orders']) AS metric, unnest(figures) AS value,
       position
FROM (
    SELECT customer_segment, [sum(total_amount)::DOUBLE, count(order_id)] AS figures,
           row_number() OVER (ORDER BY customer_segment)::INT AS position
    FROM dated_orders
    GROUP BY customer_segment
)
