SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue),
       row_number() OVER (ORDER BY m.total_revenue, product_category)::INT AS position
FROM mart_revenue_by_category m
