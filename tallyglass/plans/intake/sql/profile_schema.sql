SELECT
    table_name, column_name, position, data_type,
    sum(n)::BIGINT AS row_count,
    count(value) FILTER (data_type <> 'double' OR value NOT LIKE '%nan') AS non_null
FROM ${delivered_cells}
GROUP BY ALL
