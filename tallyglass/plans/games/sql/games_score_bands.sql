WITH bands(score, band, low, high) AS (
    VALUES
        ('user_score', 'Низкая', 0, 3), ('user_score', 'Средняя', 3, 8),
        ('user_score', 'Высокая', 8, 11), ('critic_score', 'Низкая', 0, 30),
        ('critic_score', 'Средняя', 30, 80), ('critic_score', 'Высокая', 80, 101)
),
scores AS (
    UNPIVOT (SELECT user_score, critic_score::DOUBLE AS critic_score FROM ${games_of_period})
    ON user_score, critic_score INTO NAME score VALUE points
)
SELECT
    score,
    band,
    count(*) AS n,
    round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY score), 0) / 100 AS percent
FROM scores JOIN bands USING (score)
WHERE points >= low AND points < high
GROUP BY score, band
