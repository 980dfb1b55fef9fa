SELECT * REPLACE (unit_price::DOUBLE AS unit_price, total_price::DOUBLE AS total_price)
FROM int_order_items_enriched
