SELECT DISTINCT ON (o.change_id) o.change_id, o.order_id, o.customer_id,
       o.changed_at AT TIME ZONE 'UTC' AS placed_at,
       CASE WHEN c.op IS NULL THEN e.country WHEN c.op <> 'D' THEN c.country END AS customer_country,
       CASE WHEN c.op IS NULL THEN e.segment WHEN c.op <> 'D' THEN c.segment END AS customer_segment,
       CASE WHEN c.op = 'D' THEN 'deleted' WHEN c.op IS NOT NULL THEN 'feed'
            WHEN e.customer_id IS NOT NULL THEN 'extract' ELSE 'unknown' END AS origin
FROM order_feed o
LEFT JOIN customer_feed c ON c.customer_id = o.customer_id AND c.changed_at <= o.changed_at
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM shop_customers ORDER BY country, segment) e
    ON e.customer_id = o.customer_id
WHERE o.op = 'I'
ORDER BY c.changed_at DESC, c.change_id DESC
