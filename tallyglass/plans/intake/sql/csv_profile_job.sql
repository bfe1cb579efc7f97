WITH typed AS (
    SELECT
        table_name, column_name, kind, row_count, present,
        CASE kind
            WHEN 'integer' THEN TRY_CAST(cell AS BIGINT)::VARCHAR
            WHEN 'float' THEN replace(TRY_CAST(cell AS DOUBLE) || ';', '-0.0;', '0.0;')
            ELSE cell
        END AS content,
        if(kind <> 'text' AND isfinite(TRY_CAST(cell AS DOUBLE)), TRY_CAST(cell AS DOUBLE), NULL) AS x
    FROM ${present_cells} JOIN ${csv_scan_inferred} USING (table_name, column_name)
),
counted AS (
    SELECT *, count(content) OVER (PARTITION BY table_name, column_name, content) AS copies FROM typed
)
SELECT
    table_name,
    column_name,
    kind,
    row_count,
    row_count - present AS missing,
    count(DISTINCT content) AS distinct_values,
    first(content ORDER BY copies DESC, content) FILTER (kind = 'text') AS top_value,
    max(copies) AS top_count,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1,
    median(x) AS median,
    quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM counted
GROUP BY table_name, column_name, kind, row_count, present
