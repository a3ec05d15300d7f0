SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
    count(DISTINCT icao24) AS aircraft, count(DISTINCT airline_icao) AS carriers,
    avg(baro_altitude) AS avg_altitude_m, avg(velocity) AS avg_velocity
FROM (SELECT DISTINCT * FROM live_flights)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
