WITH prices AS (
    SELECT
        row_id AS price_row_id,
        id,
        lower(trim(regexp_replace(
            COLUMNS(['price', 'avg_bill']), '[\s\v\x{85}\pZ]+', ' ', 'g'
        ), ' ')),
        middle_avg_bill,
        middle_coffee_cup
    FROM rest_price
)
SELECT
    * EXCLUDE (completeness, price_row_id),
    coalesce(contains(hours, 'ежедневно, круглосуточно'), false)::INT AS is_24_7,
    CASE
        WHEN contains(district, 'центральный') THEN 0
        WHEN regexp_matches(district, 'северо-|юго-') THEN 2
        WHEN district IS NOT NULL THEN 1
    END AS distance
FROM ${normalized_listings} LEFT JOIN prices USING (id)
QUALIFY row_number() OVER (
    PARTITION BY name, address ORDER BY completeness DESC, row_id, price_row_id
) = 1
