SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS nb_orders,
       active_customers / cohort_size AS retention
FROM (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month
        FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY ALL
    )
)
JOIN shop_orders USING (customer_id)
WHERE order_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
