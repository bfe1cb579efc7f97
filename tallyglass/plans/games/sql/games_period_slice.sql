SELECT
    *,
    CASE WHEN user_score >= 0 AND user_score < 11
        THEN if(user_score < 3, 'Низкая', if(user_score < 8, 'Средняя', 'Высокая'))
    END AS user_score_band,
    CASE WHEN critic_score BETWEEN 0 AND 100
        THEN if(critic_score < 30, 'Низкая', if(critic_score < 80, 'Средняя', 'Высокая'))
    END AS critic_score_band
FROM ${games_of_period}
