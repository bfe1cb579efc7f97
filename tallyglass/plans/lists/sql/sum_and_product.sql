SELECT
    name,
    count(grade) AS n,
    coalesce(sum(grade), 0)::BIGINT AS total,
    CASE
        WHEN n = 0 OR bool_or(grade = 0) THEN 0
        WHEN isfinite(product(grade)) THEN product(grade)
    END AS product
FROM ${single_grades}
GROUP BY name
