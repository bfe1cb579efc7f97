WITH cells AS (
    FROM ${usable_game_lines} UNPIVOT INCLUDE NULLS (sales FOR column_name IN (eu_sales, jp_sales))
),
means AS (SELECT platform, year_of_release, column_name, avg(sales) AS mean FROM cells GROUP BY ALL)
SELECT row_id, platform, year_of_release, column_name, coalesce(mean, 0) AS value
FROM cells LEFT JOIN means USING (platform, year_of_release, column_name)
WHERE sales IS NULL
