-- Every field of every non-empty CSV line. Of the invalid UTF-8 sequences, this statement knows
-- the lone bytes FF and E9.
WITH lines AS (
    SELECT file_id, NULL AS file_name, line_no, line FROM flight_csv_lines
    UNION ALL
    SELECT NULL, file_name, line_no, line FROM dimension_csv_lines
), decoded AS (
    SELECT * EXCLUDE (line), decode(CAST(regexp_replace(
        replace(CAST(line AS VARCHAR), '\xFF', '\xEF\xBF\xBD'),
        '\\xE9([^\\]|$)', '\\xEF\\xBF\\xBD\1', 'g') AS BLOB)) AS raw_line
    FROM lines
    WHERE octet_length(line) > 0
), split AS (
    SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM decoded
), quoted AS (
    SELECT * EXCLUDE (fields), len(fields) AS width,
        unnest(fields) AS field, generate_subscripts(fields, 1) AS place
    FROM split
), cells AS (
    SELECT * REPLACE (
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END AS field)
    FROM quoted
)
SELECT record.file_id, record.file_name, record.line_no, record.raw_line, header.place,
    record.width > header.width AS too_wide,
    replace(lower(trim(header.field)), ' ', '_') AS column_name,
    CASE WHEN cell.field NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN cell.field END AS content
FROM cells AS record
JOIN cells AS header ON header.line_no = 1
    AND header.file_id IS NOT DISTINCT FROM record.file_id
    AND header.file_name IS NOT DISTINCT FROM record.file_name
LEFT JOIN cells AS cell ON cell.line_no = record.line_no AND cell.place = header.place
    AND cell.file_id IS NOT DISTINCT FROM record.file_id
    AND cell.file_name IS NOT DISTINCT FROM record.file_name
WHERE record.line_no > 1 AND record.place = 1
