WITH gaps AS (
    UNPIVOT (
        SELECT row_id, COLUMNS(['avg_bill', 'hours', 'price', 'seats']) IS NULL
        FROM ${venues_prepare}
        UNION ALL SELECT NULL, false, false, false, false
    ) ON COLUMNS(* EXCLUDE row_id) INTO NAME name VALUE gap
)
SELECT
    a.name AS col_a,
    b.name AS col_b,
    count(*) FILTER (a.gap) AS missing_a,
    count(*) FILTER (b.gap) AS missing_b,
    count(*) FILTER (a.gap AND b.gap) AS missing_both,
    count(*) FILTER (a.gap AND NOT b.gap) AS only_a,
    count(*) FILTER (b.gap AND NOT a.gap) AS only_b
FROM gaps a JOIN gaps b ON a.row_id IS NOT DISTINCT FROM b.row_id AND a.name < b.name
GROUP BY ALL
