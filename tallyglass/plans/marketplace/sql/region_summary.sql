SELECT
    region,
    count(*) AS users_count,
    sum(total_orders)::BIGINT AS orders_count,
    round(favg(avg_order_cost)::DECIMAL(28, 8), 2)::DECIMAL(28, 2) AS avg_order_cost,
    round(10000 * sum(num_installment_orders) / orders_count)::BIGINT * 0.01 || '%'
        AS installment_orders_percent,
    round(10000 * sum(num_orders_with_promo) / orders_count)::BIGINT * 0.01 || '%'
        AS promo_orders_percent,
    round(10000 * sum(used_cancel) / users_count)::BIGINT * 0.01 || '%' AS cancelled_users_percent
FROM ${customer_feature_mart}
GROUP BY region
