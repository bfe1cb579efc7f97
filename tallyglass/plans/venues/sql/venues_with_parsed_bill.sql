SELECT *, TRY_CAST(
    round_even(list_avg(regexp_extract_all(avg_bill, '[0-9]+')[1:2]::DOUBLE[]), 0) AS INT
) AS parsed_bill
FROM ${venues_prepare}
