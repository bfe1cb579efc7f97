WITH counts(join_name, left_rows, right_rows, left_matched, right_unmatched, left_join_rows) AS (
    SELECT
        'venues',
        (SELECT count(*) FROM rest_info),
        (SELECT count(*) FROM rest_price),
        (SELECT count(*) FROM rest_info SEMI JOIN rest_price USING (id)),
        (SELECT count(*) FROM rest_price ANTI JOIN rest_info USING (id)),
        (SELECT count(*) FROM rest_info LEFT JOIN rest_price USING (id))
    UNION ALL
    SELECT
        'bank',
        (SELECT count(*) FROM bank_information),
        (SELECT count(*) FROM clients_information),
        (SELECT count(*) FROM bank_information SEMI JOIN clients_information USING (userid)),
        (SELECT count(*) FROM clients_information ANTI JOIN bank_information USING (userid)),
        (SELECT count(*) FROM bank_information LEFT JOIN clients_information USING (userid))
)
SELECT
    join_name, left_rows, right_rows, left_matched,
    left_rows - left_matched AS left_unmatched,
    right_unmatched, left_join_rows,
    left_matched / nullif(left_rows, 0) AS matched_share
FROM counts
