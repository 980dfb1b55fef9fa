SELECT status, count(*) AS count, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, status)::INT AS position
FROM dated_orders
GROUP BY status
