WITH names AS (SELECT unnest(['rating', 'chain', 'seats', 'middle_avg_bill', 'is_24_7']) AS name),
cells AS (
    UNPIVOT (SELECT row_id, rating, chain, seats, middle_avg_bill, is_24_7 FROM ${venues_prepare})
    ON COLUMNS(* EXCLUDE row_id) INTO NAME name VALUE x
),
pairs AS (
    SELECT a.name AS col_a, b.name AS col_b, count(*) AS n,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b USING (row_id)
    GROUP BY ALL
)
SELECT col_a, col_b, coalesce(n, 0) AS n, correlation
FROM (FROM names a(col_a), names b(col_b)) LEFT JOIN pairs USING (col_a, col_b)
