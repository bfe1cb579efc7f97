WITH cells AS (
    SELECT 'bank_information' AS table_name, column_name, x
    FROM (FROM bank_information UNION ALL BY NAME SELECT NULL AS userid)
    UNPIVOT INCLUDE NULLS
        (x FOR column_name IN (score, objects, products, credit_card, loyalty, churn))
    UNION ALL SELECT 'clients_information', 'age', age FROM clients_information
    UNION ALL SELECT 'clients_information', 'age', NULL
)
SELECT
    table_name,
    column_name,
    min(x) AS min_value,
    max(x) AS max_value,
    CASE count(x)
        WHEN count(TRY_CAST(x AS TINYINT)) THEN 'tinyint'
        WHEN count(TRY_CAST(x AS SMALLINT)) THEN 'smallint'
        WHEN count(TRY_CAST(x AS INTEGER)) THEN 'int'
        ELSE 'bigint'
    END AS narrow_type
FROM cells
GROUP BY table_name, column_name
