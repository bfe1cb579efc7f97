WITH costs AS (
    SELECT order_id, sum(price + delivery_cost)::DECIMAL(28, 2) AS cost
    FROM ${closed_orders} JOIN order_items USING (order_id)
    GROUP BY order_id
    HAVING count(order_item_id) > 0
)
SELECT row_number() OVER (ORDER BY cost DESC NULLS FIRST, order_id) AS position, order_id, cost
FROM costs
