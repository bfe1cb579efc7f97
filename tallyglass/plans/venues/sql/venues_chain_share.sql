WITH counts AS (
    SELECT if(grouping(category) = 1, 'all', 'category') AS scope,
        category, chain, count(*) AS venues
    FROM ${venues_prepare}
    WHERE chain IS NOT NULL
    GROUP BY chain, ROLLUP (category)
)
SELECT *, venues / sum(venues) OVER (PARTITION BY scope, category) AS share
FROM counts
WHERE scope = 'all' OR category IS NOT NULL
