SELECT name, count(row_id) > 0 AS known, coalesce(avg(grade), 0) AS avg_grade
FROM (FROM ${single_grades} UNION ALL SELECT NULL, 'нет в журнале', NULL)
GROUP BY name
