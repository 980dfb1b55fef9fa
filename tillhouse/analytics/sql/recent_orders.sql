SELECT row_number() OVER (
           ORDER BY order_date DESC, order_id, status, customer_country, customer_segment
       ) AS position,
       * REPLACE (total_amount::DOUBLE AS total_amount)
FROM selected_orders
