WITH samples AS (
    FROM (FROM ${venues_prepare} UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS
        (x FOR series IN (rating, chain, seats, middle_avg_bill, middle_coffee_cup))
)
SELECT series AS column_name, n, mean, std, min_value, q1, median, q3, max_value, iqr
FROM ${summary_of_samples}
