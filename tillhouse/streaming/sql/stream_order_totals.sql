SELECT o.change_id, o.order_id, o.changed_at AT TIME ZONE 'UTC' AS placed_at,
       count(product_id) AS nb_products, coalesce(sum(total_price), 0)::DOUBLE AS total_amount
FROM timely_order_changes o
LEFT JOIN timely_new_lines l
    ON l.order_id = o.order_id
    AND l.changed_at BETWEEN o.changed_at - INTERVAL 10 MINUTES
                         AND o.changed_at + INTERVAL 60 MINUTES
WHERE o.op = 'I'
GROUP BY ALL
