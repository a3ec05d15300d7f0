WITH records AS MATERIALIZED ({{ flight_records }}), stored AS (
    SELECT * EXCLUDE (record_id), trim(airline, ' ') AS carrier, trim(origin_airport, ' ') AS origin
    FROM flights
), delivered AS (
    SELECT * EXCLUDE (file_id, line_no),
        trim(airline, ' ') AS carrier, trim(origin_airport, ' ') AS origin
    FROM records
    WHERE COLUMNS('^(year|month|day|flight_number|airline|origin_airport)$') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, month, day, flight_number, carrier, origin
        ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT * EXCLUDE (carrier, origin), 'untouched' AS merge_action
FROM stored ANTI JOIN delivered USING (year, month, day, flight_number, carrier, origin)
UNION ALL
SELECT * EXCLUDE (carrier, origin), 'updated'
FROM delivered SEMI JOIN stored USING (year, month, day, flight_number, carrier, origin)
UNION ALL
SELECT * EXCLUDE (carrier, origin), 'inserted'
FROM delivered ANTI JOIN stored USING (year, month, day, flight_number, carrier, origin)
