WITH located AS (
    SELECT distance, middle_avg_bill, corrected_avg_bill, count(*) OVER (PARTITION BY distance) AS size
    FROM ${venues_repair} JOIN ${venues_prepare} USING (row_id)
    WHERE distance IS NOT NULL
),
samples AS (
    SELECT {'distance': distance, 'measure': measure, 'venues': size} AS series, bill::DOUBLE AS x
    FROM located UNPIVOT INCLUDE NULLS (bill FOR measure IN (middle_avg_bill, corrected_avg_bill))
)
SELECT series.*, n, mean, q1, median, q3, lower_whisker, upper_whisker FROM ${summary_of_samples}
