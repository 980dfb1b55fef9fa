SELECT coalesce(r.suite, 'all') AS suite, count(*) FILTER (status = 'PASS') AS passed,
       count(*) FILTER (status = 'FAIL') AS failed, count(*) FILTER (status = 'WARN') AS warned,
       count(*) AS total, if(failed > 0, 'FAIL', 'OK') AS verdict
FROM model_results r
WHERE r.suite IN ('staging', 'mart_columns')
GROUP BY ROLLUP (r.suite)
