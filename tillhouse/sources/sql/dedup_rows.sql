SELECT item_id, order_id, product_id, quantity, unit_price::DOUBLE AS unit_price,
       count(*) AS n_copies
FROM shop_order_items l
GROUP BY item_id, order_id, product_id, quantity, l.unit_price
