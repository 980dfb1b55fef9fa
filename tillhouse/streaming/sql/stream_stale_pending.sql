SELECT change_id, order_id, store_id, (changed_at + INTERVAL 48 HOURS) AT TIME ZONE 'UTC' AS deadline
FROM timely_order_changes o
WHERE op = 'I' AND status = 'pending' AND order_id IS NOT NULL
  AND changed_at + INTERVAL 72 HOURS
      < (SELECT max(changed_at) FROM timely_order_changes WHERE order_id IS NOT NULL)
  AND NOT EXISTS (
      FROM timely_order_changes s
      WHERE s.order_id = o.order_id AND (s.op = 'D' OR s.status IN ('shipped', 'cancelled'))
        AND s.changed_at BETWEEN o.changed_at AND o.changed_at + INTERVAL 48 HOURS
  )
