WITH lines AS (
    SELECT row_id, [
        {'text': piece, 'number': if(piece SIMILAR TO '[0-9]+', TRY_CAST(piece AS BIGINT), NULL)}
        FOR piece IN regexp_extract_all(coalesce(entry, ''), '[^\s\v\x{85}\pZ]+')
    ] AS pieces
    FROM typed_entries
)
SELECT
    row_id,
    [piece.text FOR piece IN pieces IF piece.number IS NULL] AS words,
    [piece.number FOR piece IN pieces IF piece.number IS NOT NULL] AS numbers
FROM lines
