WITH erased AS (
    SELECT customer_id FROM (SELECT DISTINCT ON (customer_id) * FROM customer_feed
                             ORDER BY changed_at DESC, change_id DESC)
    WHERE op = 'D'
),
erased_orders AS (SELECT order_id FROM stg_orders SEMI JOIN erased USING (customer_id)),
customers AS (
    SELECT false AS later, * FROM stg_customers
    UNION ALL SELECT true, * FROM stg_customers ANTI JOIN erased USING (customer_id)
),
placed AS (
    SELECT false AS later, * FROM stg_orders
    UNION ALL SELECT true, * FROM stg_orders ANTI JOIN erased USING (customer_id)
                                             ANTI JOIN erased_orders USING (order_id)
),
lines AS (
    SELECT *, quantity * unit_price::DECIMAL(28, 2) AS amount FROM (
        SELECT false AS later, * FROM stg_order_items
        UNION ALL SELECT true, * FROM stg_order_items ANTI JOIN erased_orders USING (order_id)
    )
),
sold AS (SELECT * FROM lines LEFT JOIN stg_products USING (product_id)),
stored (table_name, later, amount) AS (
    SELECT 'order_items', later, amount FROM lines
    UNION ALL SELECT unnest(['customers', 'customers_backup']), later, NULL FROM customers
    UNION ALL SELECT 'products', unnest([false, true]), NULL FROM stg_products
    UNION ALL SELECT 'orders', later, NULL FROM placed
    UNION ALL SELECT 'mart_revenue_by_category', later, sum(amount) FROM sold GROUP BY later, category
    UNION ALL
    SELECT 'mart_orders_summary', later, sum(amount)
    FROM placed LEFT JOIN customers USING (later, customer_id) LEFT JOIN sold USING (later, order_id)
    GROUP BY later, order_id, order_date, status, country, segment
)
SELECT table_name, count(*) FILTER (NOT later) AS n_before, count(*) FILTER (later) AS n_after,
       coalesce(sum(amount) FILTER (NOT later), min(if_none))::DOUBLE AS revenue_before,
       coalesce(sum(amount) FILTER (later), min(if_none))::DOUBLE AS revenue_after
FROM (VALUES ('customers', NULL), ('customers_backup', NULL), ('products', NULL), ('orders', NULL),
             ('order_items', 0), ('mart_orders_summary', 0), ('mart_revenue_by_category', 0)
     ) AS listed (table_name, if_none)
LEFT JOIN stored USING (table_name)
GROUP BY ALL
