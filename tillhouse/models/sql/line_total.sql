SELECT delivery_no, item_id, quantity, unit_price, total_price::DOUBLE AS total_price, malformed
FROM landed_lines
