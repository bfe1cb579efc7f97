SELECT column_name, value, count(*) AS n
FROM ${game_cells} JOIN ${game_number_columns} USING (column_name)
WHERE value IS NOT NULL AND number IS NULL
GROUP BY column_name, value
