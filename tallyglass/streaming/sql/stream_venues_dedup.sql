SELECT row_id, id, name, address, category, hours, count(*) OVER venue AS listings
FROM ${normalized_listings}
WINDOW venue AS (PARTITION BY name, address)
QUALIFY row_number() OVER (venue ORDER BY completeness DESC, row_id) = 1
