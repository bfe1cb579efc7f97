SELECT (row_number() OVER (ORDER BY seats DESC, row_id))::INT AS position,
    row_id, name, address, category, seats
FROM ${venues_prepare}
WHERE seats > 1000
QUALIFY position <= 5
