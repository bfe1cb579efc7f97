WITH fields AS (
    SELECT
        old.category,
        unnest(['seats', 'bill', 'price']) AS field,
        unnest([old.seats, old.parsed_bill, length(old.price)])::DOUBLE AS was,
        unnest([new.seats, new.corrected_avg_bill, length(new.price)])::DOUBLE AS became
    FROM ${venues_with_parsed_bill} old JOIN ${venues_repair} new USING (row_id)
)
SELECT
    field,
    category,
    count(*) AS venues,
    count(*) - count(was) AS missing_before,
    count(became) - count(was) AS filled,
    count(*) - count(became) AS missing_after,
    median(was) FILTER (field <> 'price') AS median_before,
    median(became) FILTER (field <> 'price') AS median_after
FROM fields
GROUP BY field, category
