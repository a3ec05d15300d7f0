WITH reports AS (
    SELECT * EXCLUDE (record_id), false AS is_new, [record_id] AS place FROM flights
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_id, line_no), true AS is_new, [file_id, line_no] AS place
    FROM {{ flight_records }}
), latest AS (
    SELECT * EXCLUDE (place), to_json(
        (year, month, day, flight_number, trim(airline, ' '), trim(origin_airport, ' '))) AS flight
    FROM reports
    WHERE COLUMNS('^(year|month|day|flight_number|airline|origin_airport)$') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight, is_new ORDER BY place DESC) = 1
), cells AS MATERIALIZED (
    FROM (SELECT is_new, CAST(COLUMNS(* EXCLUDE (is_new)) AS VARCHAR) FROM latest)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (flight, is_new))))
)
SELECT column_name, count(*) FILTER (stored.cell IS NULL) AS filled,
    count(*) FILTER (delivered.cell IS NULL) AS cleared,
    count(*) FILTER (stored.cell <> delivered.cell) AS altered
FROM (FROM cells WHERE NOT is_new) AS stored
JOIN (FROM cells WHERE is_new) AS delivered USING (flight, column_name)
WHERE stored.cell IS DISTINCT FROM delivered.cell
GROUP BY column_name
