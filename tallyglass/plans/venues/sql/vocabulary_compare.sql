WITH words AS (
    SELECT chain, lower(unnest(regexp_extract_all(name, '[^\s\v\x{85}\pZ]+'))) AS word
    FROM rest_info
),
of_chains AS (SELECT word FROM words WHERE chain = 1),
of_independents AS (SELECT word FROM words WHERE chain = 0)
SELECT 'intersect' AS operation, word FROM (FROM of_chains INTERSECT FROM of_independents)
UNION ALL SELECT 'union', word FROM (FROM of_chains UNION FROM of_independents)
UNION ALL SELECT 'except', word FROM (FROM of_chains EXCEPT FROM of_independents)
