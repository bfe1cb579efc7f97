WITH groups(table_name, basis, copies) AS (
    SELECT 'new_games', 'row', n
    FROM (SELECT * EXCLUDE row_id, count(*) n FROM new_games GROUP BY ALL)
    UNION ALL
    SELECT 'rest_info', 'row', n
    FROM (SELECT * EXCLUDE row_id, count(*) n FROM rest_info GROUP BY ALL)
    UNION ALL
    SELECT 'rest_price', 'row', n
    FROM (SELECT * EXCLUDE row_id, count(*) n FROM rest_price GROUP BY ALL)
    UNION ALL
    SELECT 'bank_information', 'row', n
    FROM (SELECT *, count(*) n FROM bank_information GROUP BY ALL)
    UNION ALL
    SELECT 'clients_information', 'row', n
    FROM (SELECT *, count(*) n FROM clients_information GROUP BY ALL)
    UNION ALL
    SELECT 'new_games', 'key', count(*) FROM new_games GROUP BY name, platform, year_of_release
    UNION ALL SELECT 'rest_info', 'key', count(*) FROM rest_info GROUP BY id
    UNION ALL SELECT 'rest_price', 'key', count(*) FROM rest_price GROUP BY id
    UNION ALL SELECT 'bank_information', 'key', count(*) FROM bank_information GROUP BY userid
    UNION ALL SELECT 'clients_information', 'key', count(*) FROM clients_information GROUP BY userid
    -- A single copy changes no count, and keeps an empty table in the result.
    UNION ALL SELECT table_name, unnest(['row', 'key']), 1 FROM ${delivered_columns}
)
SELECT
    table_name,
    basis,
    sum(copies - 1)::BIGINT AS surplus_rows,
    count(*) FILTER (copies > 1) AS repeated_groups,
    surplus_rows = 0 AS is_unique
FROM groups
GROUP BY table_name, basis
