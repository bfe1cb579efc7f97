-- Over a relation paired(col_a, col_b, a, b) of levels, which the enclosing statement defines.
WITH cells AS (
    SELECT col_a, col_b, a, b, count(*) AS observed
    FROM paired WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
),
row_totals AS (SELECT col_a, col_b, a, sum(observed) AS total_a FROM cells GROUP BY ALL),
column_totals AS (SELECT col_a, col_b, b, sum(observed) AS total_b FROM cells GROUP BY ALL),
full_tables AS (
    SELECT
        col_a, col_b, a, b,
        coalesce(observed, 0) AS seen,
        total_a * total_b / sum(observed) OVER (PARTITION BY col_a, col_b) AS expected
    FROM row_totals
    JOIN column_totals USING (col_a, col_b)
    LEFT JOIN cells USING (col_a, col_b, a, b)
)
SELECT
    col_a,
    col_b,
    sum(seen)::BIGINT AS n,
    count(DISTINCT a)::INT AS levels_a,
    count(DISTINCT b)::INT AS levels_b,
    CASE WHEN least(levels_a, levels_b) > 1 THEN sum((seen - expected) ** 2 / expected) END
        AS chi_square
FROM full_tables
GROUP BY col_a, col_b
