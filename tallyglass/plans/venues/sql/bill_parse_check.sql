SELECT
    split_part(avg_bill, ':', 1) AS bill_type,
    count(*) AS venues,
    count(*) FILTER (parsed_bill = coalesce(middle_avg_bill, middle_coffee_cup)) AS agreeing,
    count(*) FILTER (parsed_bill <> coalesce(middle_avg_bill, middle_coffee_cup)) AS differing,
    count(parsed_bill) - agreeing - differing AS recovered,
    count(*) - count(parsed_bill) AS unparsed
FROM ${venues_with_parsed_bill}
WHERE avg_bill IS NOT NULL
GROUP BY bill_type
