WITH filled AS (
    SELECT
        row_id,
        category,
        rating,
        price,
        coalesce(seats, round_even(
            median(seats::DOUBLE) FILTER (category IS NOT NULL AND district IS NOT NULL)
                OVER (PARTITION BY category, district), 0
        )::INT, 0) AS seats,
        coalesce(parsed_bill, round_even(
            median(parsed_bill::DOUBLE) FILTER (price IS NOT NULL) OVER (PARTITION BY price), 0
        )::INT) AS bill
    FROM ${venues_with_parsed_bill}
),
levels AS (
    SELECT price AS level, median(bill::DOUBLE) AS typical
    FROM filled WHERE price IS NOT NULL AND bill IS NOT NULL GROUP BY price
)
SELECT
    row_id,
    seats,
    CASE
        WHEN seats < 5 THEN 0
        WHEN category IS NULL THEN 2
        WHEN seats > quantile_cont(seats::DOUBLE, 0.75) OVER (PARTITION BY category) THEN 2
        ELSE 1
    END AS seats_type,
    CASE
        WHEN rating < 0 THEN NULL
        WHEN rating < 3 THEN 'Низкая'
        WHEN rating < 4 THEN 'Средняя'
        WHEN rating < 4.5 THEN 'Высокая'
        WHEN rating < 5.1 THEN 'Очень высокая'
    END AS rating_cat,
    bill AS corrected_avg_bill,
    coalesce(price, (
        SELECT level FROM levels WHERE bill IS NOT NULL ORDER BY abs(typical - bill), level LIMIT 1
    )) AS price
FROM filled
