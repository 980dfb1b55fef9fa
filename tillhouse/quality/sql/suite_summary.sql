SELECT coalesce(r.suite, 'all') AS suite, count(*) FILTER (status = 'PASS') AS passed,
       count(*) FILTER (status = 'FAIL') AS failed, count(*) FILTER (status = 'WARN') AS warned,
       count(*) FILTER (status = 'REJECTED') AS rejected, count(*) AS total,
       if(failed + rejected > 0, 'FAIL', 'OK') AS verdict
FROM user_results r
GROUP BY ROLLUP (r.suite)
HAVING total > 0
