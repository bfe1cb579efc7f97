WITH variants AS (
    SELECT
        column_name,
        lower(trim(regexp_replace(value, '[\s\v\x{85}\pZ]+', ' ', 'g'), ' ')) AS normalized,
        count(DISTINCT value) AS n
    FROM (FROM rest_info UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (name, category, address, district, hours))
    GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS spellings, count(normalized) AS normalized_values,
    count(*) FILTER (n > 1) AS values_with_variants
FROM variants
GROUP BY column_name
