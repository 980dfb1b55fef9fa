SELECT table_name, column_name, order_id, order_date, status, customer_country, customer_segment,
       product_category, coalesce(total_amount, total_revenue)::DOUBLE AS amount
FROM (
    SELECT 'mart_orders_summary' AS table_name, to_json(m) AS content, * FROM mart_orders_summary m
    UNION ALL BY NAME
    SELECT 'mart_revenue_by_category' AS table_name, to_json(m) AS content, *
    FROM mart_revenue_by_category m
)
JOIN shop_rules USING (table_name)
WHERE kind = 'not_null' AND json_type(content, column_name) = 'NULL'
