WITH counts AS (
    SELECT column_name, value, count(value) AS uses
    FROM (FROM rest_info UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (id, name, category, address, district, hours))
    GROUP BY ALL
)
SELECT
    column_name,
    sum(uses)::BIGINT AS n,
    count(value) AS distinct_values,
    first(value ORDER BY uses DESC, value) AS top_value,
    nullif(max(uses), 0) AS top_count
FROM counts
GROUP BY column_name
