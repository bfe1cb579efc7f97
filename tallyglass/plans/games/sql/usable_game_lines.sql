SELECT * REPLACE (lower(name) AS name, lower(genre) AS genre)
FROM ${games_csv_typed_read}
WHERE name IS NOT NULL AND genre IS NOT NULL
