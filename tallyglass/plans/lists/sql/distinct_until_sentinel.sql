WITH parsed AS (
    SELECT session_id, row_id, TRY_CAST(
        regexp_extract(entry, '^[\s\v\x{85}\pZ]*([+-]?[0-9]+)[\s\v\x{85}\pZ]*$', 1) AS BIGINT
    ) AS number
    FROM typed_entries
    WHERE session_id IS NOT NULL
),
read_in_order AS (
    SELECT *, bool_or(number < 0) OVER (PARTITION BY session_id ORDER BY row_id) AS stopped
    FROM parsed
)
SELECT session_id, list_prepend(
    0, list(DISTINCT number ORDER BY number DESC) FILTER (number IS NOT NULL AND NOT stopped)
) AS numbers
FROM read_in_order
GROUP BY session_id
