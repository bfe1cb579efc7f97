SELECT
    if(grouping(category) = 1, 'all', 'category') AS scope,
    category,
    count(*) AS n,
    count(*) FILTER (seats IS NULL) AS null_seats,
    count(*) FILTER (seats = 0) AS zero_seats,
    round_even(1000 * null_seats / nullif(n, 0), 0) / 10 AS null_percent,
    round_even(1000 * zero_seats / nullif(n, 0), 0) / 10 AS zero_percent
FROM rest_info
GROUP BY ROLLUP (category)
HAVING grouping(category) = 1 OR category IS NOT NULL
