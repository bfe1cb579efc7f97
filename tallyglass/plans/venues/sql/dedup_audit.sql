SELECT
    row_id, name, address, completeness,
    count(*) OVER venue AS group_size,
    first_value(row_id) OVER (venue ORDER BY completeness DESC, row_id) AS kept_row_id,
    row_id = kept_row_id AS kept
FROM ${normalized_listings}
WINDOW venue AS (PARTITION BY name, address)
QUALIFY group_size > 1
