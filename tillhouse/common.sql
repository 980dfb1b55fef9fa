-- Relations that the plain SQL statements share.
WITH
-- The four sources and the models.
stg_customers AS (SELECT DISTINCT * FROM shop_customers),
stg_products AS (SELECT DISTINCT * FROM shop_products),
stg_orders AS (SELECT DISTINCT * FROM shop_orders),
stg_order_items AS (SELECT DISTINCT * FROM shop_order_items),

int_orders_enriched AS (
    SELECT o.*, country AS customer_country, segment AS customer_segment,
           signup_date AS customer_signup_date
    FROM stg_orders o LEFT JOIN stg_customers USING (customer_id)
),
int_order_items_enriched AS (
    SELECT l.* EXCLUDE (item_id), quantity * unit_price::DECIMAL(28, 2) AS total_price,
           name AS product_name, category AS product_category
    FROM stg_order_items l LEFT JOIN stg_products USING (product_id)
),
mart_orders_summary AS (
    SELECT order_id, order_date, status, customer_country, customer_segment,
           count(product_id) AS nb_products, coalesce(sum(total_price), 0) AS total_amount
    FROM int_orders_enriched LEFT JOIN int_order_items_enriched USING (order_id)
    GROUP BY ALL
),
mart_revenue_by_category AS (
    SELECT product_category, count(DISTINCT order_id) AS nb_orders,
           sum(total_price) AS total_revenue
    FROM int_order_items_enriched
    GROUP BY ALL
),
order_amounts AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(28, 2)) AS amount
    FROM stg_order_items
    GROUP BY ALL
),
order_calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM shop_orders
),

-- The order mart with no filter, and with the selection of the ready-made reports.
dated_orders AS (SELECT * FROM mart_orders_summary WHERE order_date IS NOT NULL),
selected_orders AS (
    SELECT * FROM mart_orders_summary
    WHERE order_date BETWEEN DATE '2024-03-01' AND DATE '2025-10-31'
      AND customer_country IN ('FR', 'DE', 'UK')
      AND customer_segment IN ('retail', 'vip')
      AND status IN ('pending', 'shipped')
),

-- Baskets.
basket_members AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items
    WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders)
),
basket_pairs AS (
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_members)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
           a.n AS n_a, b.n AS n_b
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
),

-- Delivered CSV text. A header is split like a line, and has no line_id.
split_text AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM (
        SELECT line_id, file_id, line_text FROM delivery_lines WHERE line_text <> ''
        UNION ALL
        SELECT NULL, file_id, regexp_replace(header_line, '^\x{FEFF}', '') FROM delivery_files
    )
),
file_headers AS (
    SELECT f.*, [lower(trim(field, E' \t\r\n\f')) FOR field IN fields] AS names
    FROM delivery_files f JOIN split_text USING (file_id)
    WHERE line_id IS NULL
),
judged_lines AS (
    SELECT *,
           CASE WHEN names IS NULL OR len(list_distinct(names)) < len(names) THEN 'header'
                WHEN fields IS NULL THEN 'quoting'
                WHEN len(fields) > len(names) THEN 'extra_fields' END AS reason,
           [
               CASE WHEN fields[i] NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None')
                    THEN fields[i] END
               FOR i IN generate_series(1, len(names))
           ] AS cells
    FROM split_text JOIN file_headers USING (file_id)
    WHERE line_id IS NOT NULL
),
landed_tables AS (
    SELECT delivery_no, source_name, count(*) AS n_files,
           list_sort(list_distinct(flatten(list(coalesce(names, []))))) AS column_names
    FROM file_headers
    GROUP BY ALL
),
landed_rows AS (
    SELECT delivery_no, source_name, map(column_names, aligned) AS cell, n_copies
    FROM (
        SELECT delivery_no, source_name, column_names, aligned, count(*) AS n_copies
        FROM (
            SELECT *, [cells[list_position(names, name)] FOR name IN column_names] AS aligned
            FROM judged_lines JOIN landed_tables USING (delivery_no, source_name)
            WHERE reason IS NULL
        )
        GROUP BY ALL
    )
),
landed_columns AS (
    SELECT delivery_no, source_name, unnest(column_names) AS column_name FROM landed_tables
),
landed_cells AS (
    SELECT delivery_no, source_name, n_copies, unnest(map_keys(cell)) AS column_name,
           unnest(map_values(cell)) AS value
    FROM landed_rows
),
required_columns (source_name, required) AS (VALUES
    ('customers', ['customer_id', 'country', 'signup_date', 'segment']),
    ('products', ['product_id', 'name', 'category', 'cost']),
    ('orders', ['order_id', 'customer_id', 'store_id', 'order_date', 'status']),
    ('order_items', ['item_id', 'order_id', 'product_id', 'quantity', 'unit_price'])
),
landed_lines AS (
    SELECT *, CASE WHEN NOT malformed THEN try_cast(quantity AS DECIMAL(10, 0))
                                           * try_cast(unit_price AS DECIMAL(28, 2)) END AS total_price
    FROM (
        SELECT delivery_no, cell['item_id'] AS item_id, cell['order_id'] AS order_id,
               cell['product_id'] AS product_id, cell['quantity'] AS quantity,
               cell['unit_price'] AS unit_price,
               len([text FOR text IN [quantity, unit_price]
                    IF NOT regexp_full_match(text, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *')]) > 0 AS malformed
        FROM landed_rows WHERE source_name = 'order_items'
    )
),
landed_orders AS (
    SELECT delivery_no, cell['order_id'] AS order_id, cell['customer_id'] AS customer_id,
           cell['order_date'] AS order_date, cell['status'] AS status,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
                     AND order_date[:4] <> '0000'
                THEN try_cast(order_date[:10] AS DATE) END AS parsed_date,
           order_date IS NOT NULL AND parsed_date IS NULL AS malformed
    FROM landed_rows WHERE source_name = 'orders'
),

-- The shop's checks. They look at cells: those of the models, and those of each delivery.
value_sets (column_name, allowed) AS (
    SELECT unnest(names), allowed FROM (VALUES
        (['country', 'customer_country'], ['FR', 'DE', 'US', 'UK', 'ES']),
        (['segment', 'customer_segment'], ['retail', 'enterprise', 'vip']),
        (['status'], ['pending', 'shipped', 'cancelled']),
        (['category', 'product_category'], ['electronics', 'clothing', 'sports', 'home'])
    ) AS sets (names, allowed)
),
shop_rules AS (
    SELECT suite, table_name, part[1] AS kind, part[2] AS column_name,
           CASE WHEN part[3] = 'fail' THEN part[4]::DOUBLE END AS fail_below,
           CASE WHEN part[3] = 'warn' THEN part[4]::DOUBLE END AS warn_below
    FROM (
        SELECT suite, table_name, string_split(unnest(rules), ' ') AS part FROM (VALUES
            ('staging', 'stg_customers', [
                'schema', 'row_count', 'missing customer_id', 'duplicate customer_id',
                'invalid segment', 'invalid country']),
            ('staging', 'stg_orders', [
                'schema', 'row_count', 'missing order_id', 'missing customer_id',
                'missing order_date', 'duplicate order_id', 'invalid status']),
            ('staging', 'stg_order_items', [
                'schema', 'row_count', 'missing order_id', 'missing product_id', 'missing quantity',
                'missing unit_price', 'min quantity fail 1', 'min unit_price warn 0']),
            ('staging', 'stg_products', [
                'schema', 'row_count', 'missing product_id', 'missing name', 'duplicate product_id',
                'invalid category', 'min cost fail 0']),
            ('intermediate', 'int_orders_enriched', [
                'schema', 'row_count', 'duplicate order_id', 'missing order_id',
                'missing customer_id', 'missing order_date', 'missing customer_country',
                'missing customer_segment', 'invalid status', 'invalid customer_segment',
                'invalid customer_country']),
            ('intermediate', 'int_order_items_enriched', [
                'schema', 'row_count', 'missing order_id', 'missing product_id',
                'missing product_name', 'missing product_category', 'invalid product_category',
                'min total_price warn 0', 'min quantity fail 1']),
            ('marts', 'mart_orders_summary', [
                'schema', 'row_count', 'duplicate order_id', 'missing order_id',
                'missing total_amount', 'missing nb_products', 'min nb_products fail 1',
                'min total_amount warn 0', 'invalid status', 'invalid customer_segment',
                'invalid customer_country']),
            ('marts', 'mart_revenue_by_category', [
                'schema', 'row_count', 'duplicate product_category', 'invalid product_category',
                'missing product_category', 'missing total_revenue', 'min total_revenue fail 0',
                'min nb_orders fail 1']),
            ('mart_columns', 'mart_orders_summary', [
                'unique order_id', 'not_null order_id', 'not_null order_date', 'not_null status',
                'not_null customer_country', 'not_null customer_segment', 'not_null nb_products',
                'not_null total_amount', 'accepted_values status',
                'accepted_values customer_country', 'accepted_values customer_segment']),
            ('mart_columns', 'mart_revenue_by_category', [
                'unique product_category', 'accepted_values product_category',
                'not_null product_category', 'not_null nb_orders', 'not_null total_revenue'])
        ) AS suites (suite, table_name, rules)
    )
),
model_cells AS (
    SELECT table_name, unnest(json_keys(content)) AS column_name,
           unnest(json_extract_string(content, '$.*')) AS value
    FROM (
        SELECT 'stg_customers' AS table_name, to_json(t) AS content
        FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_customers) t
        UNION ALL SELECT 'stg_products', to_json(t)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_products) t
        UNION ALL SELECT 'stg_orders', to_json(t)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_orders) t
        UNION ALL SELECT 'stg_order_items', to_json(t)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_items) t
        UNION ALL SELECT 'int_orders_enriched', to_json(t)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM int_orders_enriched) t
        UNION ALL SELECT 'int_order_items_enriched', to_json(t)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM int_order_items_enriched) t
        UNION ALL SELECT 'mart_orders_summary', to_json(t)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_orders_summary) t
        UNION ALL SELECT 'mart_revenue_by_category', to_json(t)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_revenue_by_category) t
    )
),
model_values AS (
    SELECT table_name, column_name, value, count(*) AS n,
           bool_or(NOT list_contains(allowed, value)) AS outside
    FROM model_cells LEFT JOIN value_sets USING (column_name)
    GROUP BY ALL
),
model_results AS (
    WITH sizes AS (
        SELECT table_name, sum(n) / count(DISTINCT column_name) AS n_rows
        FROM model_values GROUP BY ALL
    ),
    volumes (table_name, low, high) AS (
        SELECT 'int_orders_enriched', 95 * count(*), 105 * count(*) FROM stg_orders
        UNION ALL
        SELECT 'int_order_items_enriched', 98 * count(*), 102 * count(*) FROM stg_order_items
        UNION ALL
        SELECT 'mart_orders_summary', 95 * count(*), 105 * count(*) FROM int_orders_enriched
        UNION ALL
        SELECT 'mart_revenue_by_category', 400, 400
    ),
    observations AS (
        SELECT suite, table_name, kind, column_name, fail_below, warn_below,
               CASE WHEN kind = 'min' THEN min(try_cast(value AS DOUBLE))
                    WHEN kind = 'row_count' THEN coalesce(min(n_rows), 0)
                    ELSE coalesce(sum(
                        CASE WHEN kind IN ('missing', 'not_null') AND value IS NULL THEN n
                             WHEN kind = 'invalid' AND outside THEN n
                             WHEN kind = 'accepted_values' AND outside THEN 1
                             WHEN kind = 'duplicate' AND n > 1 THEN 1
                             WHEN kind = 'unique' AND n > 1 AND value IS NOT NULL THEN 1 END
                    ), 0) END AS observed
        FROM shop_rules
        LEFT JOIN model_values USING (table_name, column_name)
        LEFT JOIN sizes USING (table_name)
        GROUP BY suite, table_name, kind, column_name, fail_below, warn_below
    )
    SELECT suite, table_name, kind, column_name, observed,
           CASE WHEN kind = 'min' AND observed < fail_below THEN 'FAIL'
                WHEN kind = 'min' AND (observed IS NULL OR observed < warn_below) THEN 'WARN'
                WHEN kind = 'min' THEN 'PASS'
                WHEN kind = 'row_count'
                THEN if(coalesce(observed * 100 BETWEEN low AND high, observed > 0), 'PASS', 'FAIL')
                ELSE if(observed = 0, 'PASS', 'FAIL') END AS status
    FROM observations LEFT JOIN volumes USING (table_name)
),
user_results AS (
    WITH declared AS (
        SELECT r.*, required, [entry FOR entry IN value_list IF entry IS NOT NULL] AS entries,
               kind NOT IN ('schema', 'row_count', 'missing', 'duplicate', 'invalid', 'min')
               OR coalesce(comparison NOT IN ('=', '!=', '<', '<=', '>', '>='), false)
               OR kind IN ('schema', 'invalid') AND coalesce(len(entries), 0) = 0
               OR kind <> 'schema' AND required IS NULL
               OR kind NOT IN ('schema', 'row_count')
                  AND NOT coalesce(list_contains(required, column_name), false) AS rejected,
               len([entry FOR entry IN entries IF entry NOT IN coalesce(required, [])]) AS n_absent
        FROM check_rules r LEFT JOIN required_columns ON table_name = 'shop_' || source_name
    ),
    observations AS (
        SELECT rule_id,
               CASE WHEN kind = 'schema' THEN min(n_absent)
                    WHEN kind = 'min' THEN min(try_cast(value AS DOUBLE)) FILTER (
                        v.column_name NOT IN ('country', 'segment', 'name', 'category', 'status')
                        OR regexp_full_match(value, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *'))
                    ELSE coalesce(sum(
                        CASE WHEN kind = 'row_count' OR kind = 'missing' AND value IS NULL THEN n
                             WHEN kind = 'invalid' AND NOT list_contains(entries, value) THEN n
                             WHEN kind = 'duplicate' AND n > 1 THEN 1 END
                    ), 0) END AS figure
        FROM declared d
        LEFT JOIN model_values v
            ON replace(v.table_name, 'stg_', 'shop_') = d.table_name
            AND v.column_name = if(kind = 'row_count', required[1], d.column_name)
        GROUP BY rule_id, kind
    )
    SELECT rule_id, suite, table_name, kind,
           CASE WHEN NOT skipped AND NOT rejected THEN figure END AS observed,
           CASE WHEN skipped THEN 'WARN' WHEN rejected THEN 'REJECTED'
                WHEN kind <> 'min' THEN if(holds, 'PASS', 'FAIL')
                WHEN figure < fail_below THEN 'FAIL'
                WHEN figure IS NULL OR figure < warn_below THEN 'WARN' ELSE 'PASS' END AS status
    FROM (
        SELECT *,
               kind <> 'schema' AND bool_or(kind = 'schema' AND NOT rejected AND n_absent > 0)
                   OVER (PARTITION BY suite, table_name ORDER BY rule_id) AS skipped,
               CASE WHEN kind = 'row_count' AND min_rows IS NOT NULL AND max_rows IS NOT NULL
                    THEN figure BETWEEN min_rows AND max_rows
                    WHEN kind = 'schema' OR comparison IS NULL OR threshold IS NULL
                    THEN (kind = 'row_count') = (figure > 0)
                    WHEN figure = threshold THEN comparison IN ('=', '<=', '>=')
                    WHEN figure < threshold THEN comparison IN ('!=', '<', '<=')
                    ELSE comparison IN ('!=', '>', '>=') END AS holds
        FROM declared JOIN observations USING (rule_id)
    )
),
delivery_results AS (
    WITH expected AS (
        SELECT delivery_no, source_name, 'stg_' || source_name AS table_name,
               len([name FOR name IN required
                    IF NOT list_contains(coalesce(column_names, []), name)]) AS n_absent,
               (SELECT count(*) FROM landed_rows r
                WHERE r.delivery_no = d.delivery_no AND r.source_name = s.source_name) AS n_rows
        FROM (SELECT DISTINCT delivery_no FROM delivery_files) d
        JOIN required_columns s ON true
        LEFT JOIN landed_tables USING (delivery_no, source_name)
    ),
    counted AS (
        SELECT delivery_no, source_name, column_name, value, count(*) AS n
        FROM landed_cells GROUP BY ALL
    ),
    observations AS (
        SELECT delivery_no, table_name, kind, column_name, fail_below, warn_below,
               kind <> 'schema' AND n_absent > 0 AS skipped,
               CASE WHEN kind = 'schema' THEN n_absent
                    WHEN n_absent > 0 THEN NULL
                    WHEN kind = 'row_count' THEN n_rows
                    WHEN kind = 'min' THEN min(try_cast(value AS DOUBLE))
                        FILTER (regexp_full_match(value, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *'))
                    ELSE coalesce(sum(
                        CASE WHEN kind = 'missing' AND value IS NULL THEN n
                             WHEN kind = 'invalid' AND NOT list_contains(allowed, value) THEN n
                             WHEN kind = 'duplicate' AND n > 1 THEN 1 END
                    ), 0) END AS observed
        FROM expected
        JOIN shop_rules USING (table_name)
        LEFT JOIN counted USING (delivery_no, source_name, column_name)
        LEFT JOIN value_sets USING (column_name)
        GROUP BY delivery_no, table_name, kind, column_name, fail_below, warn_below, n_absent, n_rows
    )
    SELECT delivery_no, table_name, kind, column_name, observed,
           CASE WHEN observed < fail_below THEN 'FAIL'
                WHEN observed IS NULL OR observed < warn_below THEN 'WARN'
                WHEN kind = 'min' OR (kind = 'row_count') = (observed > 0) THEN 'PASS'
                ELSE 'FAIL' END AS status,
           skipped
    FROM observations
),

-- Each source row with the blocking checks that it breaks.
judged_customers AS (
    SELECT *, concat_ws(',',
        if(count(customer_id) OVER (PARTITION BY customer_id) > 1, 'duplicate:customer_id', NULL),
        if(country NOT IN ('FR', 'DE', 'US', 'UK', 'ES'), 'invalid:country', NULL),
        if(segment NOT IN ('retail', 'enterprise', 'vip'), 'invalid:segment', NULL),
        if(customer_id IS NULL, 'missing:customer_id', NULL)
    ) AS reasons FROM stg_customers
),
judged_products AS (
    SELECT *, concat_ws(',',
        if(count(product_id) OVER (PARTITION BY product_id) > 1, 'duplicate:product_id', NULL),
        if(category NOT IN ('electronics', 'clothing', 'sports', 'home'), 'invalid:category', NULL),
        if(cost < 0, 'min:cost', NULL),
        if(name IS NULL, 'missing:name', NULL),
        if(product_id IS NULL, 'missing:product_id', NULL)
    ) AS reasons FROM stg_products
),
judged_orders AS (
    SELECT *, concat_ws(',',
        if(count(order_id) OVER (PARTITION BY order_id) > 1, 'duplicate:order_id', NULL),
        if(status NOT IN ('pending', 'shipped', 'cancelled'), 'invalid:status', NULL),
        if(customer_id IS NULL, 'missing:customer_id', NULL),
        if(order_date IS NULL, 'missing:order_date', NULL),
        if(order_id IS NULL, 'missing:order_id', NULL)
    ) AS reasons FROM stg_orders
),
judged_order_items AS (
    SELECT *, concat_ws(',',
        if(quantity < 1, 'min:quantity', NULL),
        if(order_id IS NULL, 'missing:order_id', NULL),
        if(product_id IS NULL, 'missing:product_id', NULL),
        if(quantity IS NULL, 'missing:quantity', NULL),
        if(unit_price IS NULL, 'missing:unit_price', NULL)
    ) AS reasons FROM stg_order_items
),

-- What a refresh makes of each delivery: its order mart, and which steps would succeed.
delivery_marts AS (
    SELECT o.delivery_no, o.order_id, parsed_date AS order_date, status,
           c.cell['country'] AS customer_country, c.cell['segment'] AS customer_segment,
           count(product_id) AS nb_products, coalesce(sum(total_price), 0) AS total_amount
    FROM landed_orders o
    LEFT JOIN (SELECT * FROM landed_rows WHERE source_name = 'customers') c
        ON c.delivery_no = o.delivery_no AND c.cell['customer_id'] = o.customer_id
    LEFT JOIN landed_lines l ON l.delivery_no = o.delivery_no AND l.order_id = o.order_id
    GROUP BY ALL
),
delivery_steps AS (
    SELECT delivery_no, mart_orders, mart_revenue,
           n_sources = 4 AND delivery_no NOT IN (
               SELECT delivery_no FROM judged_lines JOIN required_columns USING (source_name)
               WHERE reason IS NOT NULL
           ) AS ingests,
           delivery_no NOT IN (
               SELECT delivery_no FROM delivery_results WHERE status = 'FAIL'
           ) AS passes_gate,
           delivery_no NOT IN (
               SELECT delivery_no FROM landed_lines WHERE malformed
               UNION SELECT delivery_no FROM landed_orders WHERE malformed
           ) AS builds,
           -- Behind the gate, only a null can still fail a mart test.
           delivery_no NOT IN (
               SELECT delivery_no FROM delivery_marts
               WHERE status IS NULL OR customer_country IS NULL OR customer_segment IS NULL
               UNION
               SELECT l.delivery_no FROM landed_lines l
               LEFT JOIN (SELECT * FROM landed_rows WHERE source_name = 'products') p
                   ON p.delivery_no = l.delivery_no AND p.cell['product_id'] = l.product_id
               WHERE p.cell['category'] IS NULL
           ) AS passes_tests
    FROM (
        SELECT delivery_no, count(required) AS n_sources
        FROM landed_tables LEFT JOIN required_columns USING (source_name)
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT delivery_no, count(*) AS mart_orders, sum(total_amount)::DOUBLE AS mart_revenue
        FROM delivery_marts GROUP BY ALL
    ) USING (delivery_no)
),

-- The sources after all of their change feeds.
latest_order_changes AS (
    SELECT DISTINCT ON (order_id) * FROM order_feed WHERE order_id IS NOT NULL
    ORDER BY changed_at DESC, change_id DESC
),
current_orders AS (
    SELECT *, NULL::BIGINT AS change_id FROM stg_orders ANTI JOIN order_feed USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (op, changed_at, received_at) FROM latest_order_changes WHERE op <> 'D'
),
timely_order_changes AS (
    SELECT DISTINCT * FROM order_feed WHERE received_at <= changed_at + INTERVAL 24 HOURS
),
timely_new_lines AS (
    SELECT DISTINCT *, quantity * unit_price::DECIMAL(28, 2) AS total_price
    FROM item_feed WHERE op = 'I' AND received_at <= changed_at + INTERVAL 24 HOURS
)
