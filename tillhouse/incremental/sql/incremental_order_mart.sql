WITH current_customers AS (
    SELECT * FROM stg_customers ANTI JOIN customer_feed USING (customer_id)
    UNION ALL
    SELECT customer_id, country, signup_date, segment
    FROM (SELECT DISTINCT ON (customer_id) * FROM customer_feed
          ORDER BY changed_at DESC, change_id DESC)
    WHERE op <> 'D' AND customer_id IS NOT NULL
),
current_lines AS (
    SELECT * FROM stg_order_items ANTI JOIN item_feed USING (item_id)
    UNION ALL
    SELECT item_id, order_id, product_id, quantity, unit_price
    FROM (SELECT DISTINCT ON (item_id) * FROM item_feed ORDER BY changed_at DESC, change_id DESC)
    WHERE op <> 'D' AND item_id IS NOT NULL
)
SELECT order_id, order_date, status, country AS customer_country, segment AS customer_segment,
       count(product_id) AS nb_products,
       coalesce(sum(quantity * unit_price::DECIMAL(28, 2)), 0)::DOUBLE AS total_amount
FROM current_orders
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_lines USING (order_id)
LEFT JOIN stg_products USING (product_id)
GROUP BY ALL
