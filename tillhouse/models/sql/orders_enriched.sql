SELECT * FROM int_orders_enriched
