WITH customers AS MATERIALIZED (
    SELECT row_number() OVER () AS line, * EXCLUDE (userid, last_name, first_name)
    FROM (FROM ${churn_prepare} UNION ALL BY NAME SELECT NULL AS userid)
),
numbers AS (
    SELECT line, name, x, min(x) OVER whole AS low, max(x) OVER whole AS high
    FROM customers UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (line, gender, city))))
    WINDOW whole AS (PARTITION BY name)
),
levels AS (
    SELECT line, name, CASE
        WHEN x IS NOT NULL
        THEN if(low = high, 0, least(9, floor(10 * (x - low) / (high - low))))::INT
    END::VARCHAR AS level
    FROM numbers
    UNION ALL
    SELECT line, name, level FROM customers UNPIVOT INCLUDE NULLS (level FOR name IN (gender, city))
),
paired AS (
    SELECT l.name AS col_a, r.name AS col_b, l.level AS a, r.level AS b
    FROM levels l JOIN levels r ON l.line = r.line AND l.name < r.name
)
SELECT col_a, col_b, coalesce(COLUMNS(['n', 'levels_a', 'levels_b']), 0), chi_square
FROM (SELECT DISTINCT col_a, col_b FROM paired)
LEFT JOIN ${chi_square_of_pairs} USING (col_a, col_b)
