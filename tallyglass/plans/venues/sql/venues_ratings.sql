WITH samples AS (
    SELECT category AS series, rating AS x FROM ${venues_prepare} WHERE category IS NOT NULL
)
SELECT
    (row_number() OVER (ORDER BY round(mean, 9) DESC NULLS LAST, series))::INT AS position,
    series AS category, n, mean, std, min_value, q1, median, q3, max_value
FROM ${summary_of_samples}
