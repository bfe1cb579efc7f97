SELECT category, seats_type, count(*) AS venues,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM ${venues_repair} JOIN ${venues_prepare} USING (row_id)
WHERE category IS NOT NULL
GROUP BY category, seats_type
