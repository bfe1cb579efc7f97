SELECT order_id, count(*) AS reviews, min(review_score) AS min_score, max(review_score) AS max_score
FROM ${closed_orders} JOIN order_reviews USING (order_id)
GROUP BY order_id
HAVING reviews > 1
