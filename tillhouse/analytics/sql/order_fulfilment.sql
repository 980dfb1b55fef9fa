WITH placed AS (
    SELECT DISTINCT ON (order_id) * FROM order_feed WHERE op = 'I' AND order_id IS NOT NULL
    ORDER BY changed_at, change_id
),
outcomes AS (
    SELECT DISTINCT ON (p.order_id) p.store_id, date_trunc('week', p.changed_at)::DATE AS week,
           if(c.op = 'D', 'deleted', coalesce(c.status, 'open')) AS outcome,
           (epoch_us(c.changed_at) - epoch_us(p.changed_at)) / 3.6e9 AS hours
    FROM placed p LEFT JOIN order_feed c
        ON c.order_id = p.order_id AND (c.op = 'D' OR c.status IN ('shipped', 'cancelled'))
        AND (c.changed_at > p.changed_at
             OR c.changed_at = p.changed_at AND c.change_id >= p.change_id)
    ORDER BY c.changed_at, c.change_id
)
SELECT * EXCLUDE (waits), waits[(n_shipped + 1) // 2] AS median_hours,
       waits[(9 * n_shipped + 9) // 10] AS p90_hours
FROM (
    SELECT store_id, week, count(*) AS n_orders,
           count(*) FILTER (outcome = 'shipped') AS n_shipped,
           count(*) FILTER (outcome = 'cancelled') AS n_cancelled,
           count(*) FILTER (outcome = 'deleted') AS n_deleted,
           count(*) FILTER (outcome = 'open') AS n_open,
           list(hours ORDER BY hours) FILTER (outcome = 'shipped') AS waits
    FROM outcomes GROUP BY ALL
)
