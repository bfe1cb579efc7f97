WITH samples AS (
    SELECT churn AS series, 37 AS bins, age::DOUBLE AS x
    FROM ${churn_prepare} WHERE churn IS NOT NULL
)
SELECT series AS churn, bin, lower_edge, upper_edge, n, density, group_median
FROM ${histogram_of_samples}
JOIN (SELECT series, median(x) AS group_median FROM samples GROUP BY series) USING (series)
