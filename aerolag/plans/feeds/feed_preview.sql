SELECT 'weather' AS feed,
    CAST(row_number() OVER (ORDER BY fetched_at DESC, airport_code) AS INTEGER) AS row_no,
    airport_code, temp_f, weather_main, wind_speed_mph
FROM weather_current
QUALIFY row_no <= 10
UNION ALL BY NAME
SELECT 'live' AS feed,
    CAST(row_number() OVER (ORDER BY fetched_at DESC, icao24) AS INTEGER) AS row_no,
    callsign, airline_icao, latitude, longitude, velocity
FROM live_flights
QUALIFY row_no <= 10
