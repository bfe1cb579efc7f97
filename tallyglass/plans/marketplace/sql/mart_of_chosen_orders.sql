-- The mart over a relation chosen_orders, which the enclosing statement defines.
WITH placed AS (
    SELECT *, order_status = 'Отменено' AS canceled
    FROM chosen_orders JOIN shop_users USING (buyer_id)
),
leading_regions AS (
    SELECT region FROM placed GROUP BY region ORDER BY count(*) DESC, region NULLS LAST LIMIT 3
),
described AS (
    SELECT
        placed.*,
        (SELECT avg(if(review_score > 5, review_score // 10, review_score))
         FROM order_reviews r WHERE r.order_id = placed.order_id) AS rating,
        (SELECT sum(price + delivery_cost)
         FROM order_items i WHERE i.order_id = placed.order_id AND NOT canceled) AS spent,
        paid.*
    FROM placed, LATERAL (
        SELECT
            bool_or(payment_installments > 1) AS in_parts,
            bool_or(payment_type = 'промокод') AS promo,
            bool_or(payment_sequential BETWEEN 1 AND 2 AND payment_type = 'денежный перевод')
                AS wired
        FROM order_payments p WHERE p.order_id = placed.order_id
    ) paid
    WHERE user_id IS NOT NULL AND region IN (FROM leading_regions)
)
SELECT
    user_id,
    region,
    min(order_purchase_ts) AS first_order_ts,
    max(order_purchase_ts) AS last_order_ts,
    date_diff('day', first_order_ts::DATE, last_order_ts::DATE)::INT AS lifetime,
    count(*) AS total_orders,
    avg(rating) AS avg_order_rating,
    count(rating) AS num_orders_with_rating,
    count(*) FILTER (canceled) AS num_canceled_orders,
    avg(canceled::INT) AS canceled_orders_ratio,
    sum(spent)::DECIMAL(28, 2) AS total_order_costs,
    (sum(spent) * 100)::DOUBLE / (count(spent) * 100) AS avg_order_cost,
    count(*) FILTER (in_parts) AS num_installment_orders,
    count(*) FILTER (promo) AS num_orders_with_promo,
    max(wired::INT) AS used_money_transfer,
    max(in_parts::INT) AS used_installments,
    max(canceled::INT) AS used_cancel
FROM described
GROUP BY user_id, region
