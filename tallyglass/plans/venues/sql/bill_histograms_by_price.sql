WITH samples AS (
    SELECT price AS series, 60 AS bins, parsed_bill::DOUBLE AS x FROM ${venues_with_parsed_bill}
)
SELECT series AS price, bin, lower_edge, upper_edge, n, density, median, p99
FROM ${histogram_of_samples}
JOIN (
    SELECT series, median(x) AS median, quantile_cont(x, 0.99) AS p99 FROM samples GROUP BY series
) USING (series)
