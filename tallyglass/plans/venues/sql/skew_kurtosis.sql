SELECT
    measure,
    count(x) AS n,
    CASE WHEN n >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END AS skewness,
    CASE WHEN n >= 4 THEN if(min(x) = max(x), 0, kurtosis(x)) END AS kurtosis
FROM (FROM ${venues_prepare} UNION ALL BY NAME SELECT NULL AS row_id)
UNPIVOT INCLUDE NULLS (x FOR measure IN (rating, seats, middle_avg_bill))
GROUP BY measure
