SELECT order_id, order_status, count(*) OVER (PARTITION BY order_status) AS status_total
FROM ${closed_orders}
WHERE order_id NOT IN (SELECT order_id FROM order_items WHERE order_item_id IS NOT NULL)
