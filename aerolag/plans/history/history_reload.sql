WITH judged AS (
    SELECT *, NOT too_wide AND bad_column IS NULL AS loaded,
        TRY_CAST(TRY_CAST(cell['departure_delay'] AS DOUBLE) AS FLOAT) >= 15 AS delayed
    FROM {{ checked_flight_records }}
)
SELECT file_id, count(line_no) AS records, count(*) FILTER (loaded) AS loaded_rows,
    count(*) FILTER (too_wide) AS too_many_fields,
    count(*) FILTER (NOT too_wide AND NOT loaded) AS bad_number,
    count(*) FILTER (loaded AND delayed) AS delayed_flights,
    CAST(sum(count(*) FILTER (loaded)) OVER () AS BIGINT) AS table_rows
FROM (SELECT file_id FROM flight_csv_lines WHERE line_no = 1) LEFT JOIN judged USING (file_id)
GROUP BY file_id
