WITH compared AS (
    SELECT delivery_no, source_name, column_name, value AS label, NULL::DECIMAL(38, 28) AS number
    FROM landed_cells
    WHERE source_name || ' ' || column_name IN ('customers country', 'customers segment',
        'products category', 'orders status', 'orders store_id')
    UNION ALL
    SELECT delivery_no, source_name, column_name, NULL, try_cast(value AS DECIMAL(38, 28))
    FROM landed_cells
    WHERE source_name || ' ' || column_name IN ('products cost', 'order_items quantity',
        'order_items unit_price') AND regexp_full_match(value, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *')
),
pairs AS (
    SELECT delivery_no, source_name, column_name, lag(delivery_no) OVER earlier AS previous_no,
           n_values, lag(n_values) OVER earlier AS n_previous
    FROM (SELECT delivery_no, source_name, column_name, count(*) AS n_values
          FROM compared GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY source_name, column_name ORDER BY delivery_no)
),
gaps AS (
    SELECT p.*, label, number,
           sum(if(c.delivery_no = p.delivery_no, n_previous, -n_values)) AS gap
    FROM pairs p JOIN compared c USING (source_name, column_name)
    WHERE c.delivery_no IN (p.delivery_no, previous_no) AND previous_no IS NOT NULL
    GROUP BY ALL
),
distances AS (
    SELECT delivery_no, source_name, column_name, previous_no, n_values, n_previous,
           if(count(number) > 0, 2 * max(abs(so_far)), sum(abs(gap))) AS apart
    FROM (SELECT *, sum(gap) OVER (PARTITION BY delivery_no, source_name, column_name
                                   ORDER BY number) AS so_far FROM gaps)
    GROUP BY ALL
)
SELECT * EXCLUDE (apart), apart::DOUBLE / (2 * n_values * n_previous) AS distance,
       if(5 * apart > n_values * n_previous, 'WARN', 'PASS') AS status
FROM distances
