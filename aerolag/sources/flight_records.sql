SELECT
    file_id,
    line_no,
    cell['year']::DOUBLE::SMALLINT AS year,
    cell['month']::DOUBLE::TINYINT AS month,
    cell['day']::DOUBLE::TINYINT AS day,
    cell['day_of_week']::DOUBLE::TINYINT AS day_of_week,
    cell['airline'] AS airline,
    cell['flight_number']::DOUBLE::INTEGER AS flight_number,
    cell['tail_number'] AS tail_number,
    cell['origin_airport'] AS origin_airport,
    cell['destination_airport'] AS destination_airport,
    cell['scheduled_departure'] AS scheduled_departure,
    cell['departure_time'] AS departure_time,
    cell['departure_delay']::DOUBLE::FLOAT AS departure_delay,
    cell['taxi_out']::DOUBLE::FLOAT AS taxi_out,
    cell['wheels_off'] AS wheels_off,
    cell['scheduled_time']::DOUBLE::FLOAT AS scheduled_time,
    cell['elapsed_time']::DOUBLE::FLOAT AS elapsed_time,
    cell['air_time']::DOUBLE::FLOAT AS air_time,
    cell['distance']::DOUBLE::FLOAT AS distance,
    cell['wheels_on'] AS wheels_on,
    cell['taxi_in']::DOUBLE::FLOAT AS taxi_in,
    cell['scheduled_arrival'] AS scheduled_arrival,
    cell['arrival_time'] AS arrival_time,
    cell['arrival_delay']::DOUBLE::FLOAT AS arrival_delay,
    cell['diverted']::DOUBLE::TINYINT AS diverted,
    cell['cancelled']::DOUBLE::TINYINT AS cancelled,
    cell['cancellation_reason'] AS cancellation_reason,
    cell['air_system_delay']::DOUBLE::FLOAT AS air_system_delay,
    cell['security_delay']::DOUBLE::FLOAT AS security_delay,
    cell['airline_delay']::DOUBLE::FLOAT AS airline_delay,
    cell['late_aircraft_delay']::DOUBLE::FLOAT AS late_aircraft_delay,
    cell['weather_delay']::DOUBLE::FLOAT AS weather_delay
FROM {{ checked_flight_records }}
WHERE NOT too_wide AND bad_column IS NULL
