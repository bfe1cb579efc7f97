SELECT DISTINCT column_name, value
FROM bank_information
UNPIVOT INCLUDE NULLS (value FOR column_name IN (objects, products, credit_card, loyalty, churn))
