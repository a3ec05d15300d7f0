-- One row per staged flight of raw and summary dimension in which it has a value.
UNPIVOT (
    SELECT is_delayed, departure_delay_min, airline_iata AS airline, origin_airport AS airport,
        CAST(scheduled_hour AS VARCHAR) AS hour, CAST(month AS VARCHAR) AS month
    FROM {{ staging_of_raw }}
) ON airline, airport, hour, month INTO NAME dimension VALUE dimension_value
