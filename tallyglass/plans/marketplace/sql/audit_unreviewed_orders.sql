SELECT order_id, order_status FROM shop_orders ANTI JOIN order_reviews USING (order_id)
