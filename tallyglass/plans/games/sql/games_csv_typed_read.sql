WITH cells AS (
    SELECT
        *,
        CASE
            WHEN ltrim(value, ' ') NOT IN
                ('', 'tbd', 'unknown', 'none', 'None', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')
            THEN ltrim(value, ' ')
        END AS text,
        CASE WHEN number = floor(number) THEN TRY_CAST(value AS BIGINT) END AS whole
    FROM ${game_cells}
)
SELECT
    row_id,
    max(text) FILTER (column_name = 'name') AS name,
    max(text) FILTER (column_name = 'platform') AS platform,
    max(whole) FILTER (column_name = 'year_of_release') AS year_of_release,
    max(text) FILTER (column_name = 'genre') AS genre,
    max(number) FILTER (column_name = 'na_sales') AS na_sales,
    max(number) FILTER (column_name = 'eu_sales') AS eu_sales,
    max(number) FILTER (column_name = 'jp_sales') AS jp_sales,
    max(number) FILTER (column_name = 'other_sales') AS other_sales,
    max(whole) FILTER (column_name = 'critic_score') AS critic_score,
    max(number) FILTER (column_name = 'user_score') AS user_score,
    max(text) FILTER (column_name = 'rating') AS rating
FROM cells
GROUP BY row_id
