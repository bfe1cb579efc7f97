WITH summary AS (
    SELECT
        column_name,
        count(number) AS n,
        min(number) AS min_value,
        avg(number) AS mean,
        median(number) AS median,
        max(number) AS max_value,
        quantile_cont(number, 0.25) AS q1,
        quantile_cont(number, 0.75) AS q3
    FROM ${game_number_columns} LEFT JOIN ${game_cells} USING (column_name)
    GROUP BY column_name
)
SELECT
    * EXCLUDE (q1, q3),
    greatest(q1 - 1.5 * (q3 - q1), min_value) AS lower_fence,
    least(q3 + 1.5 * (q3 - q1), max_value) AS upper_fence
FROM summary
