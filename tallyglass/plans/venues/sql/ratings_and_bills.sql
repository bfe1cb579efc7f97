SELECT series, if(series = 'rating', 40, 30) AS bins, x
FROM ${venues_prepare} UNPIVOT (x FOR series IN (rating, middle_avg_bill))
