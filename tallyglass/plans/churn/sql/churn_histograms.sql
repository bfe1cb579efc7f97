WITH samples AS (
    SELECT *, CASE series WHEN 'balance' THEN 25 WHEN 'age' THEN 37 ELSE 50 END AS bins
    FROM ${continuous_feature_values}
)
SELECT series AS feature, bin, lower_edge, upper_edge, n FROM ${histogram_of_samples}
