WITH examples AS (
    FROM ${venues_prepare} QUALIFY row_number() OVER (PARTITION BY is_24_7 ORDER BY row_id) <= 5
)
SELECT (row_number() OVER (ORDER BY is_24_7 DESC, row_id))::INT AS position, row_id, hours, is_24_7
FROM examples
