WITH venues AS ${venues_prepare}
SELECT address, row_id, name, category, seats
FROM venues
WHERE address = (
    SELECT address FROM venues GROUP BY address ORDER BY count(address) DESC, address LIMIT 1
)
