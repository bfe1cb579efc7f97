SELECT *
FROM order_payments
WHERE order_id IN (
    SELECT order_id FROM order_payments GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 3
)
