-- The delivered cells as a CSV reader sees them; a missing one is null.
SELECT *, CASE
    WHEN ltrim(value, ' ') NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
    THEN if(data_type = 'double', replace(value, 'inf', 'Infinity'), ltrim(value, ' '))
END AS cell
FROM ${delivered_cells}
