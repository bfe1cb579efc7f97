WITH chained AS (
    SELECT *, count(price) OVER (PARTITION BY name, category, price) AS price_uses
    FROM ${venues_prepare}
    WHERE chain = 1 AND name IS NOT NULL AND category IS NOT NULL
)
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, name, category))::INT AS position,
    name,
    category,
    count(*) AS venues,
    avg(rating) AS avg_rating,
    median(rating) AS median_rating,
    coalesce(first(price ORDER BY price_uses DESC, price), 'нет данных') AS modal_price,
    avg(middle_avg_bill) AS avg_bill_mean
FROM chained
GROUP BY name, category
QUALIFY position <= 15
