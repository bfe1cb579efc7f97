-- Over a relation samples(series, bins, x), which the enclosing statement defines.
WITH ranges AS (
    SELECT
        series,
        bins,
        count(*) AS total,
        min(x) - if(min(x) = max(x), 0.5, 0) AS low,
        max(x) + if(min(x) = max(x), 0.5, 0) AS high,
        unnest(range(bins))::INT AS bin
    FROM samples
    WHERE isfinite(x)
    GROUP BY series, bins
),
edges AS (
    SELECT
        *,
        (high - low) / bins AS width,
        low + bin * width AS lower_edge,
        if(bin = bins - 1, high, low + (bin + 1) * width) AS upper_edge
    FROM ranges
)
SELECT edges.series, bin, lower_edge, upper_edge, count(x) AS n, n / (total * width) AS density
FROM edges LEFT JOIN samples
    ON samples.series = edges.series
    AND x >= lower_edge
    AND (x < upper_edge OR (bin = edges.bins - 1 AND x = upper_edge))
GROUP BY edges.series, bin, lower_edge, upper_edge, total, width
