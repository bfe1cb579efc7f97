SELECT
    table_name,
    column_name,
    CASE
        WHEN count(cell) = 0 THEN 'text'
        WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (cell SIMILAR TO '[+-]?[0-9]+') = count(cell)
            THEN 'integer'
        WHEN bool_and(cell SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN 'float'
        ELSE 'text'
    END AS kind,
    sum(n)::BIGINT AS row_count,
    count(cell) AS present,
    CASE WHEN kind = 'text' THEN coalesce(sum(length(cell)), 0)::BIGINT END AS chars
FROM ${present_cells}
GROUP BY table_name, column_name
