-- Stages the rows of a relation named raw, which the enclosing statement defines.
SELECT
    record_id,
    trim(airline, ' ') AS airline_iata,
    flight_number,
    trim(tail_number, ' ') AS tail_number,
    trim(origin_airport, ' ') AS origin_airport,
    trim(destination_airport, ' ') AS destination_airport,
    CAST(year AS INTEGER) AS year,
    CAST(month AS INTEGER) AS month,
    CAST(day AS INTEGER) AS day,
    CAST(day_of_week AS INTEGER) AS day_of_week,
    TRY_CAST(floor(TRY_CAST(ifnull(scheduled_departure, '0') AS DOUBLE) / 100) AS INTEGER)
        AS scheduled_hour,
    CAST(departure_delay AS DOUBLE) AS departure_delay_min,
    CAST(arrival_delay AS DOUBLE) AS arrival_delay_min,
    CAST(taxi_out AS DOUBLE) AS taxi_out_min,
    CAST(air_time AS DOUBLE) AS air_time_min,
    CAST(distance AS DOUBLE) AS distance_miles,
    CAST(weather_delay AS DOUBLE) AS weather_delay_min,
    CAST(airline_delay AS DOUBLE) AS airline_delay_min,
    CAST(late_aircraft_delay AS DOUBLE) AS late_aircraft_delay_min,
    CAST(air_system_delay AS DOUBLE) AS air_system_delay_min,
    0 AS is_cancelled,
    CAST(diverted AS INTEGER) AS is_diverted,
    if(departure_delay >= 15, 1, 0) AS is_delayed,
    CAST(if(departure_delay > 0, departure_delay, 0) AS DOUBLE) AS delay_minutes
FROM raw
WHERE cancelled = 0 AND year IS NOT NULL AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
