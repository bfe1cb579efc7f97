SELECT name, sum(grade) / count(grade) AS avg_grade, min(row_id) AS first_row_id
FROM ${single_grades}
GROUP BY name
HAVING sum(grade) > 0
ORDER BY avg_grade DESC, first_row_id
LIMIT 1
