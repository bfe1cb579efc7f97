WITH located AS (
    SELECT
        corrected_avg_bill::DOUBLE AS x,
        if(distance = 0, category, NULL) AS central_category,
        ['Центр', 'Средний пояс', 'Окраины'][distance + 1] AS distance
    FROM ${venues_repair} JOIN ${venues_prepare} USING (row_id)
    WHERE corrected_avg_bill IS NOT NULL
),
samples AS (
    SELECT {'breakdown': breakdown, 'label': label} AS series, x
    FROM located UNPIVOT (label FOR breakdown IN (distance, central_category))
)
SELECT series.*, n, q1, median, q3, lower_whisker, upper_whisker FROM ${summary_of_samples}
