SELECT feature, value, count(*) AS customers, avg(outcome) AS churn_rate,
    (SELECT avg(churn) FROM ${churn_prepare}) AS overall_rate
FROM ${discrete_feature_values}
WHERE feature <> 'churn'
GROUP BY feature, value
