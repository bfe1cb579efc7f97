SELECT order_id, buyer_id, order_purchase_ts
FROM shop_orders
WHERE order_status = 'Доставлено'
    AND order_id NOT IN (SELECT order_id FROM order_payments WHERE payment_sequential IS NOT NULL)
