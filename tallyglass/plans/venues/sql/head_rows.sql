SELECT (row_number() OVER (ORDER BY row_id))::INT AS position, *
FROM rest_info
QUALIFY position <= 5
