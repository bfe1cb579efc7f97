SELECT
    is_balance,
    count(*) AS n,
    avg(score) AS mean_score,
    median(objects::DOUBLE) AS median_objects,
    median(products::DOUBLE) AS median_products,
    avg(credit_card) AS mean_credit_card,
    avg(loyalty) AS mean_loyalty,
    avg(churn) AS mean_churn,
    avg(estimated_salary) AS mean_estimated_salary
FROM ${finite_accounts}
GROUP BY is_balance
