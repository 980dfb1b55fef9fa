WITH versions AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, to_json(t) AS content
    FROM stg_customers t
    UNION ALL SELECT 'products', product_id, to_json(t) FROM stg_products t
    UNION ALL SELECT 'orders', order_id, to_json(t) FROM stg_orders t
    UNION ALL SELECT 'order_items', item_id, to_json(t) FROM stg_order_items t
),
conflicts AS (
    SELECT table_name, row_id, count(*) AS n_versions, list(content) AS contents
    FROM versions WHERE row_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
referring AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, count(*) AS n
    FROM stg_orders GROUP BY ALL
    UNION ALL SELECT 'products', product_id, count(*) FROM stg_order_items GROUP BY ALL
    UNION ALL SELECT 'orders', order_id, count(*) FROM stg_order_items GROUP BY ALL
)
SELECT table_name, row_id, n_versions,
       array_to_string([
           name FOR name IN json_keys(contents[1])
           IF len(list_distinct([json_extract(content, name) FOR content IN contents])) > 1
       ], ',') AS differing_columns,
       coalesce(n, 0) AS n_referring
FROM conflicts LEFT JOIN referring USING (table_name, row_id)
