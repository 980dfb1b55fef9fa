WITH changes AS (
    SELECT *, date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS received_in FROM item_feed
),
batches AS (SELECT DISTINCT received_in AS batch_month FROM changes),
winners AS (
    SELECT DISTINCT ON (batch_month, item_id) *
    FROM batches JOIN changes ON received_in <= batch_month
    WHERE item_id IS NOT NULL
    ORDER BY changed_at DESC, change_id DESC
),
lines AS (
    SELECT * FROM batches JOIN stg_order_items ON true ANTI JOIN winners USING (batch_month, item_id)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE op <> 'D'
)
SELECT batch_month, category AS product_category, count(DISTINCT order_id) AS nb_orders,
       sum(quantity * unit_price::DECIMAL(28, 2))::DOUBLE AS total_revenue
FROM lines LEFT JOIN stg_products USING (product_id)
GROUP BY ALL
