-- One row per grade, and one with a null grade for a row that hands in none.
SELECT row_id, name, unnest(if(len(grades) > 0, grades, [NULL])) AS grade
FROM grade_book
WHERE name IS NOT NULL
