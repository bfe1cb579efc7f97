SELECT
    hours,
    is_24_7,
    (hours IS NOT DISTINCT FROM 'ежедневно, круглосуточно')::INT AS expected,
    is_24_7 = expected AS agrees,
    count(*) AS venues
FROM ${venues_prepare}
GROUP BY hours, is_24_7
