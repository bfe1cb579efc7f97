WITH counts(table_name, column_name, n) AS (
    SELECT 'new_games', 'name', count(*) FROM new_games GROUP BY name
    UNION ALL SELECT 'rest_info', 'name', count(*) FROM rest_info GROUP BY name
    UNION ALL SELECT 'rest_info', 'address', count(*) FROM rest_info GROUP BY address
    UNION ALL SELECT 'shop_orders', 'buyer_id', count(*) FROM shop_orders GROUP BY buyer_id
    UNION ALL VALUES
        ('new_games', 'name', NULL), ('rest_info', 'name', NULL),
        ('rest_info', 'address', NULL), ('shop_orders', 'buyer_id', NULL)
),
popularity AS (
    SELECT *, count(n) OVER (PARTITION BY table_name, column_name, n) AS uses FROM counts
)
SELECT
    table_name,
    column_name,
    count(n) AS distinct_values,
    avg(n) AS mean_count,
    median(n::DOUBLE) AS median_count,
    first(n ORDER BY uses DESC, n) AS mode_count,
    min(n) AS min_count,
    max(n) AS max_count
FROM popularity
GROUP BY table_name, column_name
