SELECT
    user_id,
    region,
    min(order_purchase_ts) AS first_order_ts,
    max(order_purchase_ts) AS last_order_ts,
    date_diff('day', first_order_ts::DATE, last_order_ts::DATE)::INT AS lifetime,
    count(*) AS total_orders,
    count(*) FILTER (order_status = 'Отменено') AS num_canceled_orders
FROM ${closed_orders} JOIN shop_users USING (buyer_id)
WHERE user_id IS NOT NULL AND region IS NOT NULL
GROUP BY user_id, region
