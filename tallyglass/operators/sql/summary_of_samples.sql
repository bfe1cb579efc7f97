-- Over a relation samples(series, x), which the enclosing statement defines.
WITH fenced AS (
    SELECT
        series,
        x,
        quantile_cont(x, 0.25) OVER (PARTITION BY series) AS q1,
        quantile_cont(x, 0.75) OVER (PARTITION BY series) AS q3
    FROM samples
),
judged AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM fenced
)
SELECT
    series,
    count(x) AS n,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x) AS min_value,
    q1,
    median(x) AS median,
    q3,
    max(x) AS max_value,
    q3 - q1 AS iqr,
    min(x) FILTER (inside) AS lower_whisker,
    max(x) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outliers
FROM judged
GROUP BY series, q1, q3
