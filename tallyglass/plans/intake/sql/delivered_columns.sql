SELECT table_name, column_name, column_index::INT AS position,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END
        AS data_type
FROM duckdb_columns()
WHERE table_name IN
    ('new_games', 'rest_info', 'rest_price', 'bank_information', 'clients_information')
