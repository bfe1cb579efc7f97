WITH candidates AS (
    SELECT *, unnest(['first', 'last']) AS null_order
    FROM ${customer_feature_mart}
    WHERE total_orders >= 3
),
keyed AS (
    SELECT *, coalesce(avg_order_cost, if(null_order = 'first', 'inf', '-inf')::DOUBLE) AS sort_key
    FROM candidates
)
SELECT
    null_order,
    region,
    user_id,
    (rank() OVER (PARTITION BY null_order ORDER BY sort_key DESC))::INT AS rank,
    total_orders,
    round(avg_order_cost::DECIMAL(28, 8), 2)::DECIMAL(28, 2) AS avg_order_cost
FROM keyed
QUALIFY row_number() OVER (PARTITION BY null_order ORDER BY sort_key DESC, user_id, region) <= 15
