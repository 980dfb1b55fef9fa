SELECT * EXCLUDE (earned, spent), earned::DOUBLE AS revenue, spent::DOUBLE AS total_cost,
       (earned - spent)::DOUBLE AS margin, (earned - spent) / nullif(earned, 0) AS margin_rate
FROM (
    SELECT category AS product_category, count(*) AS n_lines, count(*) FILTER (costed) AS n_costed,
           count(*) FILTER (costed AND unit_price < cost) AS n_below_cost,
           coalesce(sum(quantity * unit_price::DECIMAL(28, 2)) FILTER (costed), 0) AS earned,
           coalesce(sum(quantity * cost::DECIMAL(28, 2)) FILTER (costed), 0) AS spent
    FROM (
        SELECT *, quantity IS NOT NULL AND unit_price IS NOT NULL AND cost IS NOT NULL AS costed
        FROM stg_order_items LEFT JOIN stg_products USING (product_id)
    )
    GROUP BY ALL
)
