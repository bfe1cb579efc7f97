SELECT churn, avg(age) AS mean_age, median(age::DOUBLE) AS median_age
FROM ${churn_prepare}
WHERE churn IS NOT NULL
GROUP BY churn
