WITH monthly AS (
    SELECT store_id, month, count(*) AS nb_orders, count(*) FILTER (cancelled) AS nb_cancelled,
           coalesce(sum(amount), 0) AS revenue
    FROM (
        SELECT store_id, date_trunc('month', order_date)::DATE AS month, order_id,
               bool_or(status = 'cancelled') AS cancelled
        FROM shop_orders WHERE order_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
    )
    LEFT JOIN order_amounts USING (order_id)
    GROUP BY ALL
)
SELECT this.* REPLACE (this.revenue::DOUBLE AS revenue),
       CASE WHEN earlier.revenue > 0 THEN this.revenue / earlier.revenue - 1 END AS growth
FROM monthly this
LEFT JOIN monthly earlier
    ON earlier.store_id IS NOT DISTINCT FROM this.store_id
    AND earlier.month = this.month - INTERVAL 1 MONTH
