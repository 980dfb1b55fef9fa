SELECT delivery_no, if(ingests, 'OK', 'FAIL') AS ingest_status,
       CASE WHEN ingests THEN if(passes_gate, 'OK', 'FAIL') END AS gate_status,
       CASE WHEN ingests AND passes_gate THEN if(builds, 'OK', 'FAIL') END AS build_status,
       CASE WHEN published THEN if(passes_tests, 'OK', 'FAIL') END AS test_status,
       if(published AND passes_tests, 'OK', 'FAIL') AS run_status,
       arg_max(mart_orders, delivery_no) FILTER (published) OVER so_far AS mart_orders,
       arg_max(mart_revenue, delivery_no) FILTER (published) OVER so_far AS mart_revenue
FROM (SELECT *, ingests AND passes_gate AND builds AS published FROM delivery_steps)
WINDOW so_far AS (ORDER BY delivery_no)
