WITH mart AS (
    SELECT * FROM delivery_marts WHERE delivery_no = (
        SELECT max(delivery_no) FROM delivery_steps WHERE ingests AND passes_gate AND builds
    )
),
kept AS (
    SELECT * FROM mart
    WHERE order_date BETWEEN DATE '2024-03-01' AND DATE '2025-10-31'
      AND customer_country IN ('FR', 'DE', 'UK') AND customer_segment IN ('retail', 'vip')
      AND status IN ('pending', 'shipped')
),
sections AS (
    SELECT 'orders' AS section, row_number() OVER (ORDER BY order_date DESC, order_id) AS position,
           order_id AS label, total_amount::DOUBLE AS value, order_date, status, customer_country,
           customer_segment, nb_products
    FROM kept
    UNION ALL BY NAME
    SELECT 'run' AS section, position, label, if(passed, 'OK', 'FAIL') AS status FROM (
        SELECT unnest([1, 2, 3, 4]) AS position, unnest(['ingest', 'gate', 'build', 'test']) AS label,
               unnest([ingests, passes_gate, builds, passes_tests]) AS passed,
               list_position([ingests, passes_gate, builds, false], false) AS reached
        FROM (SELECT * FROM delivery_steps ORDER BY delivery_no DESC LIMIT 1)
    ) WHERE position <= reached
    UNION ALL BY NAME
    SELECT 'dates' AS section, unnest([1, 2]) AS position, unnest(ends)::VARCHAR AS label
    FROM (SELECT [min(order_date), max(order_date)] AS ends FROM mart HAVING count(*) > 0)
    UNION ALL BY NAME
    SELECT *, row_number() OVER (PARTITION BY section ORDER BY label NULLS LAST) AS position FROM (
        SELECT DISTINCT unnest(['countries', 'segments', 'statuses']) AS section,
               unnest([customer_country, customer_segment, status]) AS label
        FROM mart
    )
    UNION ALL BY NAME
    SELECT 'kpi' AS section, unnest([1, 2, 3, 4]) AS position, unnest(figures) AS value,
           unnest(['total_revenue', 'nb_orders', 'avg_basket', 'avg_products']) AS label
    FROM (
        SELECT [sum(total_amount)::DOUBLE, count(DISTINCT order_id),
                sum(total_amount)::DOUBLE / count(*), avg(nb_products)] AS figures
        FROM kept HAVING count(*) > 0
    )
)
SELECT * FROM sections
