WITH groups AS (
    SELECT dimension, label, avg(middle_avg_bill) AS mean, median(middle_avg_bill::DOUBLE) AS median
    FROM (SELECT district, distance::VARCHAR AS distance, middle_avg_bill FROM ${venues_prepare})
    UNPIVOT (label FOR dimension IN (district, distance))
    GROUP BY ALL
)
SELECT * FROM groups UNPIVOT INCLUDE NULLS (value FOR stat_type IN (mean, median))
