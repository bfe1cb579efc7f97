-- One row per cell, with the number that it spells, if any.
SELECT
    row_id,
    column_name,
    value,
    CASE
        WHEN regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(value AS DOUBLE))
        THEN TRY_CAST(value AS DOUBLE)
    END AS number
FROM new_games UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
