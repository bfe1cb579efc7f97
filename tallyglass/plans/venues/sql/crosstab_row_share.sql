WITH shares AS (
    SELECT
        category,
        count(*) AS venues,
        count(*) FILTER (rating < 3) / venues AS share_low,
        count(*) FILTER (rating >= 3 AND rating < 4) / venues AS share_medium,
        count(*) FILTER (rating >= 4 AND rating < 4.5) / venues AS share_high,
        count(*) FILTER (rating >= 4.5) / venues AS share_very_high
    FROM ${venues_prepare}
    WHERE category IS NOT NULL AND rating >= 0 AND rating < 5.1
    GROUP BY category
)
SELECT (row_number() OVER (ORDER BY share_very_high, category))::INT AS position, * FROM shares
