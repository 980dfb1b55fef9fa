WITH days AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_rows,
           MAP {
               'missing order_id': count(*) - count(order_id),
               'missing product_id': count(*) - count(product_id),
               'missing quantity': count(*) - count(quantity),
               'missing unit_price': count(*) - count(unit_price),
               'min quantity': min(quantity),
               'min unit_price': min(unit_price)::DOUBLE
           } AS figures
    FROM (SELECT DISTINCT * FROM item_feed WHERE op <> 'D')
    GROUP BY day
)
SELECT day, kind, column_name, n_rows, figures[kind || ' ' || column_name] AS observed,
       CASE WHEN kind = 'missing' AND observed > 0 OR observed < fail_below THEN 'FAIL'
            WHEN observed IS NULL OR observed < warn_below THEN 'WARN' ELSE 'PASS' END AS status
FROM days JOIN shop_rules ON table_name = 'stg_order_items' AND column_name IS NOT NULL
