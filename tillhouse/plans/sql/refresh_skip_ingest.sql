WITH oldest AS (
    SELECT coalesce(arg_min(passes_gate, delivery_no), false) AS passes_gate,
           arg_min_null(COLUMNS('builds|passes_tests|mart_'), delivery_no)
    FROM delivery_steps
),
steps AS (
    SELECT *, passes_gate AND builds AS published, unnest([1, 2, 3, 4]) AS position,
           unnest(['ingest', 'gate', 'build', 'test']) AS step,
           unnest([
               'SKIP',
               if(passes_gate, 'OK', 'FAIL'),
               CASE WHEN passes_gate THEN if(builds, 'OK', 'FAIL') END,
               CASE WHEN passes_gate AND builds THEN if(passes_tests, 'OK', 'FAIL') END
           ]) AS status
    FROM oldest
)
SELECT unnest([1, 2]) AS attempt, position, step, status,
       if(published AND passes_tests, 'OK', 'FAIL') AS run_status,
       CASE WHEN published THEN mart_orders END AS mart_orders,
       CASE WHEN published THEN mart_revenue END AS mart_revenue
FROM steps
WHERE status IS NOT NULL
