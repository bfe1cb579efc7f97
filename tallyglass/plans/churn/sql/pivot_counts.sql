SELECT city, count(*) FILTER (churn = 0) AS churn_0, count(*) FILTER (churn = 1) AS churn_1
FROM ${churn_prepare}
WHERE city IS NOT NULL AND churn IN (0, 1)
GROUP BY city
