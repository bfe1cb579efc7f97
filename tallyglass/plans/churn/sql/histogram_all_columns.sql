WITH samples AS (
    SELECT series, 10 AS bins, x
    FROM bank_information UNPIVOT (x FOR series IN (COLUMNS(* EXCLUDE userid)))
)
SELECT series AS column_name, bin, lower_edge, upper_edge, n FROM ${histogram_of_samples}
