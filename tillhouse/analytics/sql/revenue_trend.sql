SELECT order_date, amount::DOUBLE AS revenue,
       sum(amount) OVER (days RANGE INTERVAL 6 DAYS PRECEDING)::DOUBLE AS revenue_7d,
       sum(amount) OVER (days RANGE INTERVAL 27 DAYS PRECEDING)::DOUBLE AS revenue_28d,
       sum(amount) OVER (PARTITION BY year(order_date) ORDER BY order_date)::DOUBLE AS revenue_ytd,
       (lag(amount, 364) OVER days)::DOUBLE AS revenue_year_ago
FROM (
    SELECT order_date, coalesce(sum(total_amount), 0) AS amount
    FROM order_calendar LEFT JOIN dated_orders USING (order_date)
    GROUP BY ALL
)
WINDOW days AS (ORDER BY order_date)
