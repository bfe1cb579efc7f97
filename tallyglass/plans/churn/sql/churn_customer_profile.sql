SELECT feature, value, count(*) AS n, count(DISTINCT userid) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM ${discrete_feature_values}
WHERE feature <> 'age'
GROUP BY feature, value
