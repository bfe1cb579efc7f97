-- Every cell of the delivered tables as text. A column of an empty table has one row with n = 0.
WITH cells AS (
    SELECT 'new_games' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM new_games)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rest_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM rest_info)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rest_price', * FROM (SELECT COLUMNS(*)::VARCHAR FROM rest_price)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bank_information', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_information)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'clients_information', * FROM (SELECT COLUMNS(*)::VARCHAR FROM clients_information)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT listed.*, value, (cells.table_name IS NOT NULL)::INT AS n
FROM ${delivered_columns} listed LEFT JOIN cells USING (table_name, column_name)
