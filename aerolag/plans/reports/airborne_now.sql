SELECT icao24, callsign, airline_icao,
    (SELECT min(airline) FROM airlines WHERE icao_code = airline_icao) AS airline_name,
    latitude, longitude, baro_altitude, velocity, fetched_at
FROM live_flights
WHERE fetched_at > (SELECT max(fetched_at) FROM live_flights) - INTERVAL 60 MINUTES
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY fetched_at DESC) = 1
