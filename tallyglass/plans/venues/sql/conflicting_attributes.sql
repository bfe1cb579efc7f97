SELECT
    name,
    list(DISTINCT category ORDER BY category) AS categories,
    count(DISTINCT category)::INT AS category_count,
    count(*) AS venues
FROM ${venues_prepare}
WHERE name IS NOT NULL AND category IS NOT NULL
GROUP BY name
HAVING category_count > 1
