SELECT name, min(row_id) AS first_row_id,
    flatten(list(coalesce(grades, []) ORDER BY row_id)) AS grades
FROM grade_book
WHERE name IS NOT NULL
GROUP BY name
