SELECT
    category,
    seats,
    count(seats) OVER (PARTITION BY category, seats) AS uses,
    quantile_cont(seats::DOUBLE, 0.75) OVER (PARTITION BY category) AS seat_limit
FROM ${venues_prepare}
WHERE category IS NOT NULL
