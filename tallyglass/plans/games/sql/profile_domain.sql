SELECT
    column_name,
    value,
    count(*) AS n,
    round_even(10000 * count(*) / sum(count(*)) OVER domain, 0) / 100 AS percent,
    count(*) OVER domain AS distinct_values,
    row_number() OVER (domain ORDER BY value NULLS LAST) <= 150 AS in_preview
FROM ${game_cells}
WHERE column_name IN ('name', 'platform', 'year_of_release', 'genre', 'rating')
GROUP BY column_name, value
WINDOW domain AS (PARTITION BY column_name)
