WITH measured AS (FROM ${venues_prepare} UNPIVOT (x FOR measure IN (seats, rating))),
samples AS (
    SELECT {'measure': measure, 'scope': 'category', 'category': category} AS series, x
    FROM measured WHERE category IS NOT NULL
    UNION ALL
    SELECT {'measure': measure, 'scope': 'all', 'category': NULL}, x FROM measured
)
SELECT series.*, n, q1, median, q3, iqr, lower_whisker, upper_whisker, outliers
FROM ${summary_of_samples}
