SELECT (row_number() OVER (ORDER BY count(*) DESC, platform))::INT AS position, platform,
    count(*) AS games
FROM ${games_of_period}
WHERE platform IS NOT NULL
GROUP BY platform
QUALIFY position <= 7
