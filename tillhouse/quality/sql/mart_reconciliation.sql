SELECT order_id, n_order_rows, revenue::DOUBLE AS line_revenue,
       (revenue * n_order_rows)::DOUBLE AS mart_revenue,
       (revenue * n_order_rows - revenue)::DOUBLE AS difference,
       CASE WHEN order_id IS NULL THEN 'null_order_id' WHEN n_order_rows = 0 THEN 'unknown_order'
            ELSE 'repeated_key' END AS reason
FROM (
    SELECT order_id, coalesce(sum(total_price), 0) AS revenue,
           (SELECT count(*) FROM int_orders_enriched o WHERE o.order_id = l.order_id) AS n_order_rows
    FROM int_order_items_enriched l
    GROUP BY order_id
)
WHERE revenue * n_order_rows <> revenue
