SELECT category, count(*) AS venues, count(*) / sum(count(*)) OVER () AS share
FROM ${venues_prepare}
WHERE category IS NOT NULL
GROUP BY category
