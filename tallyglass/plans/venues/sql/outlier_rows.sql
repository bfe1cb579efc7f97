WITH with_quartiles AS (
    SELECT *, quantile_cont(seats::DOUBLE, [0.25, 0.75]) OVER () AS q FROM ${venues_prepare}
)
SELECT
    row_id, name, category, seats,
    q[1] - 1.5 * (q[2] - q[1]) AS lower_fence,
    q[2] + 1.5 * (q[2] - q[1]) AS upper_fence,
    if(seats < lower_fence, 'low', 'high') AS side
FROM with_quartiles
WHERE seats NOT BETWEEN lower_fence AND upper_fence
