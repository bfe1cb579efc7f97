SELECT
    category,
    seat_limit,
    median(seats::DOUBLE) AS median_all,
    first(seats ORDER BY uses DESC, seats) AS mode_all,
    median(seats::DOUBLE) FILTER (seats BETWEEN 5 AND seat_limit) AS median_normal,
    first(seats ORDER BY uses DESC, seats) FILTER (seats BETWEEN 5 AND seat_limit) AS mode_normal
FROM ${seats_by_category}
GROUP BY category, seat_limit
