WITH groups AS (
    SELECT dimension, coalesce(value, 'не указано') AS label, count(*) AS venues,
        avg(rating) AS avg_rating
    FROM ${venues_prepare}
    UNPIVOT INCLUDE NULLS (value FOR dimension IN (price, district, category))
    GROUP BY ALL
)
SELECT
    dimension,
    label,
    (row_number() OVER (
        PARTITION BY dimension
        ORDER BY
            label = 'не указано',
            CASE dimension
                WHEN 'price'
                THEN list_position(['низкие', 'средние', 'выше среднего', 'высокие'], label)
            END NULLS LAST,
            CASE WHEN dimension <> 'price' THEN round(avg_rating, 9) END DESC NULLS LAST,
            label
    ))::INT AS position,
    venues,
    avg_rating
FROM groups
