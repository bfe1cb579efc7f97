WITH earlier AS (
    WITH chosen_orders AS (FROM ${closed_orders} WHERE order_purchase_ts < TIMESTAMP '2024-01-01')
    SELECT * FROM ${mart_of_chosen_orders}
)
SELECT
    user_id,
    region,
    CASE
        WHEN earlier.total_orders IS NULL THEN 'insert'
        WHEN refreshed.total_orders IS NULL THEN 'delete'
        WHEN earlier.total_orders = refreshed.total_orders THEN 'keep'
        ELSE 'update'
    END AS action,
    earlier.total_orders AS orders_before,
    refreshed.total_orders AS orders_after,
    refreshed.total_order_costs AS costs_after
FROM earlier FULL JOIN ${customer_feature_mart} refreshed USING (user_id, region)
