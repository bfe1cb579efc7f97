SELECT
    table_name,
    column_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY non_null, column_name))::INT AS position,
    row_count - non_null AS missing,
    round_even(10000 * missing / row_count, 0) / 100 AS percent
FROM ${profile_schema}
WHERE non_null < row_count
