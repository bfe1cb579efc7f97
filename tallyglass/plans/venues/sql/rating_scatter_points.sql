SELECT predictor, value::DOUBLE AS x, rating, count(*) AS n
FROM ${venues_prepare} UNPIVOT (value FOR predictor IN (middle_avg_bill, distance))
WHERE rating IS NOT NULL
GROUP BY ALL
