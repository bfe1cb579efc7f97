SELECT
    CASE
        WHEN total_orders > 10 THEN '11 и более заказов'
        WHEN total_orders > 5 THEN '6-10 заказов'
        WHEN total_orders > 1 THEN '2-5 заказов'
        ELSE '1 заказ'
    END AS segment,
    count(DISTINCT user_id) AS users_in_segment,
    (round(sum(total_orders) * 10 / count(*))::BIGINT * 0.1)::DECIMAL(20, 1) AS avg_orders,
    (round((sum(total_order_costs) * 100)::DOUBLE / sum(total_orders))::BIGINT * 0.01)
        ::DECIMAL(28, 2) AS avg_order_cost
FROM ${customer_feature_mart}
GROUP BY segment
