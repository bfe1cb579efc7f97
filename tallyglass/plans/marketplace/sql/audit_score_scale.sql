SELECT
    review_score,
    if(review_score >= 10, review_score // 10, review_score) AS rescaled_score,
    count(*) AS reviews
FROM order_reviews
GROUP BY review_score
