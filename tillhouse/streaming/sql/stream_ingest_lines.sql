SELECT DISTINCT delivery_no, item_id, order_id, product_id, quantity, unit_price FROM landed_lines
