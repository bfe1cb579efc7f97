SELECT
    avg(cost) AS avg_cost,
    median(cost::DOUBLE) AS median_cost,
    min(cost) AS min_cost,
    max(cost) AS max_cost,
    count(*) FILTER (cost > 100000) AS extra_high_orders,
    count(*) FILTER (cost > 15000) AS very_high_orders,
    count(*) FILTER (cost > 5522 AND cost <= 15000) AS high_orders,
    count(*) FILTER (cost > 1500 AND cost <= 5522) AS normal_orders,
    count(*) FILTER (cost BETWEEN 700 AND 1500) AS low_orders,
    count(*) FILTER (cost < 700) AS very_low_orders
FROM ${audit_order_costs}
