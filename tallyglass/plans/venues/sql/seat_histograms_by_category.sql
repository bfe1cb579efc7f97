WITH samples AS (SELECT category AS series, 20 AS bins, seats::DOUBLE AS x FROM ${venues_prepare})
SELECT series AS category, bin, lower_edge, upper_edge, n, density, median
FROM ${histogram_of_samples}
JOIN (SELECT series, median(x) AS median FROM samples GROUP BY series) USING (series)
