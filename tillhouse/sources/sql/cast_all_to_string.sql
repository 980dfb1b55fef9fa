SELECT COLUMNS(*)::VARCHAR FROM shop_order_items
