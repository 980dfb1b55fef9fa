SELECT product_category,
       row_number() OVER (own ORDER BY sum(total_price) DESC, product_id)::INT AS position,
       product_id, sum(total_price)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS nb_orders,
       sum(total_price) / nullif(sum(sum(total_price)) OVER own, 0) AS share
FROM int_order_items_enriched
WHERE product_id IS NOT NULL AND total_price IS NOT NULL
GROUP BY product_category, product_id
WINDOW own AS (PARTITION BY product_category)
QUALIFY position <= 10
