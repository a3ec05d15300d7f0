WITH cells AS (
    SELECT *, TRY_CAST(content AS DOUBLE) AS number FROM {{ csv_cells }} WHERE file_id IS NOT NULL
), judged AS (
    SELECT *, content IS NOT NULL AND NOT coalesce(CASE
        WHEN column_name = 'year' THEN TRY_CAST(number AS SMALLINT) = number
        WHEN column_name = 'flight_number' THEN TRY_CAST(number AS INTEGER) = number
        WHEN column_name IN ('month', 'day', 'day_of_week', 'diverted', 'cancelled')
            THEN TRY_CAST(number AS TINYINT) = number
        WHEN column_name IN (
            'departure_delay', 'taxi_out', 'scheduled_time', 'elapsed_time', 'air_time', 'distance',
            'taxi_in', 'arrival_delay', 'air_system_delay', 'security_delay', 'airline_delay',
            'late_aircraft_delay', 'weather_delay'
        ) THEN isfinite(TRY_CAST(number AS FLOAT))
        ELSE true END, false) AS is_bad
    FROM cells
)
SELECT file_id, line_no, raw_line, too_wide,
    arg_min(column_name, place) FILTER (is_bad) AS bad_column,
    map(list(column_name), list(content)) AS cell
FROM judged
GROUP BY ALL
