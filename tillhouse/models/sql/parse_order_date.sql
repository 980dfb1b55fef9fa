SELECT delivery_no, order_id, order_date, parsed_date, malformed FROM landed_orders
