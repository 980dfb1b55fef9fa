WITH meanings AS (
    SELECT column_name, map(list(lower(word)), list(meant)) AS meaning FROM (
        SELECT column_name, unnest(allowed) AS word, unnest(allowed) AS meant FROM value_sets
        UNION ALL VALUES ('country', 'GB', 'UK'), ('status', 'canceled', 'cancelled')
    ) GROUP BY ALL
),
held AS (
    SELECT 'customers' AS source_name, reasons,
           [customer_id::VARCHAR, country, signup_date::VARCHAR, segment] AS texts
    FROM judged_customers
    UNION ALL SELECT 'products', reasons, [product_id::VARCHAR, name, category, cost::VARCHAR]
    FROM judged_products
    UNION ALL SELECT 'orders', reasons,
        [order_id::VARCHAR, customer_id::VARCHAR, store_id::VARCHAR, order_date::VARCHAR, status]
    FROM judged_orders
    UNION ALL SELECT 'order_items', reasons, [item_id::VARCHAR, order_id::VARCHAR,
        product_id::VARCHAR, quantity::VARCHAR, unit_price::VARCHAR]
    FROM judged_order_items
),
cells AS (
    SELECT *, CASE WHEN regexp_full_match(text, '[ A-Za-z]*')
                   THEN meaning[lower(trim(text, ' '))] END AS meant
    FROM (
        SELECT source_name, reasons, texts, unnest(texts) AS text, unnest(required) AS column_name,
               unnest(range(len(texts))) AS place
        FROM held JOIN required_columns USING (source_name) WHERE reasons <> ''
    ) LEFT JOIN meanings USING (column_name)
),
repaired AS (
    SELECT DISTINCT source_name, list(coalesce(meant, text) ORDER BY place) AS fixed,
           list_sort(list_concat(
               [reason FOR reason IN string_split(reasons, ',') IF reason LIKE 'mi%'],
               list('invalid:' || column_name)
                   FILTER (meaning IS NOT NULL AND text IS NOT NULL AND meant IS NULL)
           )) AS broken
    FROM cells GROUP BY source_name, texts, reasons
)
SELECT source_name AS table_name,
       array_to_string([coalesce(text, '<null>') FOR text IN fixed], '|') AS record,
       array_to_string(list_concat(if(n_rows > 1, ['duplicate:' || required[1]], []), broken), ',')
           AS reasons,
       reasons = '' AS released
FROM (
    SELECT *, count(fixed[1]) FILTER (source_name <> 'order_items')
                  OVER (PARTITION BY source_name, fixed[1]) AS n_rows
    FROM repaired JOIN required_columns USING (source_name)
)
