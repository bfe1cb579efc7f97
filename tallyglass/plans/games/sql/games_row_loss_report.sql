WITH counts AS (
    SELECT
        (SELECT count(*) FROM new_games) AS lines,
        (SELECT count(*) FROM ${usable_game_lines}) AS usable,
        (SELECT count(*) FROM ${games_clean}) AS kept
)
SELECT
    lines AS rows_before,
    lines - usable AS dropped_incomplete,
    usable - kept AS dropped_duplicates,
    kept AS rows_after,
    lines - kept AS rows_removed,
    round_even(10000 * (lines - kept) / nullif(lines, 0), 0) / 100 AS percent_lost
FROM counts
