WITH chained AS (
    SELECT *, count(price) OVER (PARTITION BY name, price) AS price_uses
    FROM ${venues_prepare}
    WHERE chain = 1 AND name IS NOT NULL
)
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, name))::INT AS position,
    name,
    count(*) AS venues,
    avg(rating) AS avg_rating,
    median(rating) AS median_rating,
    coalesce(first(price ORDER BY price_uses DESC, price), 'нет данных') AS modal_price,
    avg(middle_avg_bill) AS avg_bill_mean,
    coalesce(format('{:.2f} ₽', round_even(avg(middle_avg_bill * 100.0::DOUBLE), 0) / 100), '—')
        AS avg_bill_text
FROM chained
GROUP BY name
QUALIFY position <= 15
