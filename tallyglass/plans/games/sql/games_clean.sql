WITH keyed AS (
    SELECT *, platform IS NOT NULL AND year_of_release IS NOT NULL AS grouped
    FROM ${usable_game_lines}
)
SELECT * EXCLUDE grouped REPLACE (
    coalesce(eu_sales, avg(eu_sales) FILTER (grouped) OVER peers, 0) AS eu_sales,
    coalesce(jp_sales, avg(jp_sales) FILTER (grouped) OVER peers, 0) AS jp_sales
)
FROM keyed
WINDOW peers AS (PARTITION BY platform, year_of_release)
QUALIFY row_number() OVER (
    PARTITION BY name, platform, year_of_release
    ORDER BY critic_score DESC NULLS LAST, user_score DESC NULLS LAST, row_id
) = 1
