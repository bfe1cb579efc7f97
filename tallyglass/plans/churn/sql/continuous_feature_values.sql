-- The added row of nulls keeps every feature in the result when there are no customers.
SELECT churn, series, x
FROM (FROM ${churn_prepare} UNION ALL BY NAME SELECT NULL AS userid)
UNPIVOT INCLUDE NULLS (x FOR series IN (balance, score, estimated_salary, age))
