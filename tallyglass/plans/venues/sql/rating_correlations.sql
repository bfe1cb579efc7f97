SELECT
    (row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, col_a))::INT AS position,
    col_a AS feature, n, correlation
FROM ${pearson_matrix}
WHERE col_b = 'rating' AND col_a <> 'rating'
