WITH cohorts AS (
    SELECT
        date_trunc('month', first_order_ts) AS cohort,
        count(DISTINCT user_id) AS users,
        sum(total_orders)::BIGINT AS orders,
        favg(avg_order_cost)::DECIMAL(28, 8) AS cost,
        favg(avg_order_rating)::DECIMAL(28, 8) AS rating,
        sum(used_money_transfer) AS transfers,
        sum(epoch_us(last_order_ts) - epoch_us(first_order_ts)) // (count(*) * 3600000000) AS hours
    FROM ${customer_feature_mart}
    WHERE year(first_order_ts) = 2023
    GROUP BY cohort
)
SELECT
    month(cohort)::INT AS month_num,
    strftime(cohort, '%b %Y') AS month_name,
    users AS users_count,
    orders AS orders_count,
    round(cost, 2)::DECIMAL(28, 2) AS avg_order_cost,
    round(rating, 2)::DECIMAL(12, 2) AS avg_order_rating,
    round(1000 * transfers / users)::BIGINT * 0.1 || '%' AS used_money_transfer_percent,
    format('{} days {} hours', hours // 24, hours % 24) AS avg_lifetime
FROM cohorts
