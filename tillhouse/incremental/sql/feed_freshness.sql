WITH changes AS (
    SELECT 'order_feed' AS feed, order_id AS id, change_id, changed_at, received_at FROM order_feed
    UNION ALL SELECT 'item_feed', item_id, change_id, changed_at, received_at FROM item_feed
    UNION ALL
    SELECT 'customer_feed', customer_id, change_id, changed_at, received_at FROM customer_feed
)
SELECT feed, (received_at AT TIME ZONE 'UTC')::DATE AS received_date, count(*) AS n_rows,
       count(DISTINCT change_id) AS n_changes,
       count(DISTINCT change_id) FILTER (delay > 24 * 3600) AS n_late,
       count(DISTINCT change_id) FILTER (overtaken) AS n_overtaken, max(delay) AS max_delay_seconds
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay,
           EXISTS (
               FROM changes other
               WHERE other.feed = c.feed AND other.id = c.id
                 AND other.changed_at > c.changed_at AND other.received_at < c.received_at
           ) AS overtaken
    FROM changes c
)
GROUP BY ALL
