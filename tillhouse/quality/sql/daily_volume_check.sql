SELECT *, CASE WHEN expected IS NULL THEN 'SKIP' WHEN n_orders < expected / 2 THEN 'LOW'
               WHEN n_orders > expected * 2 THEN 'HIGH' ELSE 'PASS' END AS status
FROM (
    SELECT *, (lag(n_orders, 7) OVER days + lag(n_orders, 14) OVER days
               + lag(n_orders, 21) OVER days + lag(n_orders, 28) OVER days) / 4 AS expected
    FROM (
        SELECT c.order_date, count(o.order_date) AS n_orders
        FROM order_calendar c LEFT JOIN stg_orders o ON o.order_date = c.order_date
        GROUP BY ALL
    )
    WINDOW days AS (ORDER BY order_date)
)
