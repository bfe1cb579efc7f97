SELECT
    *,
    rows_before - rows_after AS rows_removed,
    round_even(10000 * rows_removed / nullif(rows_before, 0), 0) / 100 AS percent_lost
FROM (
    SELECT (SELECT count(*) FROM rest_info) AS rows_before, count(*) AS rows_after
    FROM ${venues_prepare}
)
