SELECT
    (row_number() OVER (ORDER BY count(*) DESC, district))::INT AS position,
    district,
    count(*) AS venues,
    format('{} ({:.1f}%)', count(*), round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10)
        AS label
FROM ${venues_prepare}
WHERE district IS NOT NULL
GROUP BY district
