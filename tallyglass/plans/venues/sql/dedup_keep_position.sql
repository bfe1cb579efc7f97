WITH latest AS (
    FROM ${normalized_listings}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY name, category, address)
)
SELECT row_id, id, name, category, address
FROM latest
QUALIFY row_id = min(row_id) OVER (PARTITION BY name, address)
