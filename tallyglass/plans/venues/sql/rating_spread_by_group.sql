WITH points AS (
    SELECT dimension, coalesce(value, 'не указано') AS label, rating, count(*) AS n
    FROM ${venues_prepare}
    UNPIVOT INCLUDE NULLS (value FOR dimension IN (price, district, category))
    WHERE rating IS NOT NULL
    GROUP BY ALL
)
SELECT dimension, label, position, rating, n
FROM points JOIN ${venues_rating_by_group} USING (dimension, label)
