WITH fits AS (
    SELECT
        predictor,
        unnest(range(100))::INT AS point,
        min(value)::DOUBLE AS low,
        max(value)::DOUBLE AS high,
        regr_slope(rating, value) AS slope,
        regr_intercept(rating, value) AS intercept,
        CASE WHEN min(rating) < max(rating) THEN corr(rating, value) END AS correlation,
        count(*) AS n
    FROM ${venues_prepare} UNPIVOT (value FOR predictor IN (middle_avg_bill, distance))
    WHERE rating IS NOT NULL
    GROUP BY predictor
    HAVING low < high
)
SELECT predictor, point, low + (high - low) * point / 99 AS x, intercept + slope * x AS fitted,
    slope, intercept, correlation, n
FROM fits
