WITH samples AS ${continuous_feature_values},
ranges AS (
    SELECT series, trunc(min(x))::BIGINT AS low, round_even(max(x), 0)::BIGINT AS high,
        CASE series WHEN 'age' THEN 2 WHEN 'score' THEN 10 ELSE 5000 END AS width
    FROM samples
    GROUP BY series
),
bins AS (SELECT *, unnest(generate_series(low, high - width, width)) AS lower_edge FROM ranges)
SELECT
    series AS feature, churn, lower_edge, lower_edge + width AS upper_edge, count(*) AS n,
    count(*) / (width * sum(count(*)) OVER (PARTITION BY series, churn)) AS density
FROM samples JOIN bins USING (series)
WHERE churn IS NOT NULL
    AND x >= lower_edge
    AND (x < lower_edge + width OR (x = lower_edge + width AND lower_edge + 2 * width > high))
GROUP BY series, churn, lower_edge, width
