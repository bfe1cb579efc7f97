SELECT userid, outcome, feature, value
FROM (SELECT userid, churn AS outcome, COLUMNS(* EXCLUDE userid)::VARCHAR FROM ${churn_prepare})
UNPIVOT (
    value FOR feature
    IN (objects, products, credit_card, loyalty, churn, gender, city, is_balance, age)
)
