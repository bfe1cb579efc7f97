SELECT
    row_id, name, platform, year_of_release, critic_score, user_score,
    count(*) OVER (PARTITION BY name, platform, year_of_release) AS group_size
FROM ${usable_game_lines}
QUALIFY group_size > 1
