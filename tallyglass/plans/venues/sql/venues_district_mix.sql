WITH labels AS (
    SELECT district, if(contains(district, 'центральный'), category, NULL) AS central_category
    FROM ${venues_prepare}
)
SELECT breakdown, label, count(*) AS venues,
    count(*) / sum(count(*)) OVER (PARTITION BY breakdown) AS share
FROM labels UNPIVOT (label FOR breakdown IN (district, central_category))
GROUP BY breakdown, label
