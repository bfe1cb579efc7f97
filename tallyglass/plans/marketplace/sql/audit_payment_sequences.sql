SELECT
    order_id,
    min(payment_sequential) AS min_sequential,
    max(payment_sequential) AS max_sequential,
    count(*) AS payments,
    payments > 5 AS many_payments,
    coalesce(payments > 1 AND min_sequential > 1, false) AS late_start
FROM ${closed_orders} JOIN order_payments USING (order_id)
GROUP BY order_id
HAVING many_payments OR late_start
