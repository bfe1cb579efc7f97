WITH points AS (
    SELECT
        churn,
        age::DOUBLE - min(age::DOUBLE) OVER () AS age_offset,
        max(age::DOUBLE) OVER () - min(age::DOUBLE) OVER () AS age_span,
        balance - min(balance) OVER () AS balance_offset,
        max(balance) OVER () - min(balance) OVER () AS balance_span
    FROM ${churn_prepare}
    WHERE age IS NOT NULL AND balance IS NOT NULL AND churn IS NOT NULL
)
SELECT
    churn,
    if(age_span = 0, 0, least(19, floor(20 * age_offset / age_span)))::INT AS age_bin,
    if(balance_span = 0, 0, least(19, floor(20 * balance_offset / balance_span)))::INT
        AS balance_bin,
    count(*) AS n
FROM points
GROUP BY ALL
