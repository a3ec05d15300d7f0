WITH typed AS (
    SELECT *, CASE
        WHEN bool_and(regexp_full_match(content, '\s*[+-]?\d+\s*')) OVER whole_column THEN 'bigint'
        WHEN bool_or(content IS NOT NULL AND TRY_CAST(content AS DOUBLE) IS NULL) OVER whole_column
            THEN 'string'
        ELSE 'double' END AS data_type
    FROM {{ csv_cells }}
    WHERE file_name IS NOT NULL AND NOT too_wide
    WINDOW whole_column AS (PARTITION BY file_name, place)
)
SELECT regexp_replace(file_name, '\.csv$', '') AS table_name, line_no, column_name, data_type,
    CASE WHEN data_type = 'string' THEN content END AS text_value,
    CASE WHEN data_type <> 'string' THEN CAST(content AS DOUBLE) END AS number_value
FROM typed
