WITH stages AS (
    SELECT 'source' AS label, count(*) AS n FROM new_games
    UNION ALL SELECT 'clean', count(*) FROM ${games_clean}
    UNION ALL SELECT 'period', count(*) FROM ${games_of_period}
)
SELECT 'rows' AS section, label, n,
    round_even(10000 * n / nullif(max(n) OVER (), 0), 0) / 100 AS percent
FROM stages
UNION ALL SELECT score, band, n, percent FROM ${games_score_bands}
UNION ALL SELECT 'platform', platform, games, NULL FROM ${games_top_platforms}
