SELECT
    split_part(avg_bill, ':', 1) AS bill_type,
    count(*) AS n,
    count(middle_avg_bill) AS with_bill,
    count(middle_coffee_cup) AS with_cup
FROM rest_price
WHERE avg_bill IS NOT NULL
GROUP BY bill_type
