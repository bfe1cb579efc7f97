WITH normalized AS (
    SELECT
        row_id,
        id,
        lower(trim(regexp_replace(
            COLUMNS(['name', 'category', 'address', 'district', 'hours']),
            '[\s\v\x{85}\pZ]+', ' ', 'g'
        ), ' ')),
        CASE WHEN isfinite(rating) THEN rating END AS rating,
        chain,
        seats
    FROM rest_info
)
SELECT *, length(concat(category, hours))::INT AS completeness FROM normalized
