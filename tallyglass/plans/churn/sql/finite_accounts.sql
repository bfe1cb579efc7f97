SELECT
    * REPLACE (
        CASE WHEN isfinite(balance) THEN balance END AS balance,
        CASE WHEN isfinite(estimated_salary) THEN estimated_salary END AS estimated_salary
    ),
    coalesce(isfinite(balance), false)::INT AS is_balance
FROM bank_information
