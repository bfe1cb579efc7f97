WITH samples AS (
    SELECT price AS series, 60 AS bins, parsed_bill::DOUBLE AS x
    FROM ${venues_with_parsed_bill}
    WHERE price IS NOT NULL AND parsed_bill IS NOT NULL
)
SELECT series AS price, * EXCLUDE (series) FROM ${density_of_samples}
