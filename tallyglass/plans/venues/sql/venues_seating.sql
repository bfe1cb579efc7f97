SELECT
    category,
    count(*) AS venues,
    count(*) FILTER (seats IS NULL) AS seats_na,
    count(*) FILTER (seats = 0) AS seats_0,
    count(*) FILTER (seats < 5) AS seats_lt_5,
    count(*) FILTER (seats BETWEEN 5 AND 999) AS seats_5_1000,
    count(*) FILTER (seats >= 1000) AS seats_ge_1000,
    round_even(10000 * seats_na / venues, 0) / 100 AS seats_na_pct,
    round_even(10000 * seats_0 / venues, 0) / 100 AS seats_0_pct,
    round_even(10000 * seats_lt_5 / venues, 0) / 100 AS seats_lt_5_pct,
    round_even(10000 * seats_5_1000 / venues, 0) / 100 AS seats_5_1000_pct,
    round_even(10000 * seats_ge_1000 / venues, 0) / 100 AS seats_ge_1000_pct,
    median(seats::DOUBLE) AS seats_median,
    first(seats ORDER BY uses DESC, seats) AS seats_mode
FROM ${seats_by_category}
GROUP BY category
