SELECT item_id, order_id, product_id, unit_price::DOUBLE AS unit_price,
       usual::DOUBLE AS median_price,
       CASE WHEN l.unit_price < 0 THEN 'negative' WHEN l.unit_price = 0 THEN 'zero'
            WHEN l.unit_price > usual * 5 THEN 'high'
            WHEN l.unit_price::DECIMAL(28, 2) * 5 < usual THEN 'low' END AS reason
FROM stg_order_items l
LEFT JOIN (
    SELECT product_id, (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) * 0.5 AS usual
    FROM (
        SELECT product_id, list(unit_price::DECIMAL(28, 2) ORDER BY unit_price) AS prices
        FROM stg_order_items WHERE unit_price > 0 GROUP BY ALL
    )
) USING (product_id)
WHERE reason IS NOT NULL
