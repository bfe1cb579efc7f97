-- Over a relation samples(series, bins, x), which the enclosing statement defines.
WITH grid AS (
    SELECT
        series,
        unnest(range(200))::INT AS point,
        min(x) AS low,
        max(x) - min(x) AS span,
        stddev_samp(x) * count(*) ** -0.2 AS h
    FROM samples
    GROUP BY series
    HAVING span > 0
),
curves AS (
    SELECT
        series, point, low + span * point / 199 AS spot, count(*) * span / bins AS scale,
        avg(exp(-0.5 * ((low + span * point / 199 - x) / h) ** 2)) / (h * sqrt(2 * pi())) AS height
    FROM grid JOIN samples USING (series)
    GROUP BY series, point, low, span, h, bins
)
SELECT series, point, spot AS x, if(height < 1e-290, 0, height) AS density,
    density * scale AS scaled_count
FROM curves
