SELECT 'mart_orders_summary' AS model, 'marts' AS layer, count(*) AS n_rows,
       coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM mart_orders_summary
UNION ALL
SELECT 'mart_revenue_by_category', 'marts', count(*), coalesce(sum(total_revenue), 0)::DOUBLE
FROM mart_revenue_by_category
