WITH located AS (
    SELECT DISTINCT * FROM live_flights WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), linked AS (
    SELECT *, coalesce(callsign = lag(callsign) OVER seen
            AND fetched_at <= lag(fetched_at) OVER seen + INTERVAL 150 MINUTES, false) AS continues,
        2 * 6371 * asin(sqrt(sin(radians(latitude - lag(latitude) OVER seen) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER seen))
            * sin(radians(longitude - lag(longitude) OVER seen) / 2) ** 2)) AS step_km
    FROM located
    WINDOW seen AS (PARTITION BY icao24 ORDER BY fetched_at)
), numbered AS (
    SELECT *, count_if(NOT continues) OVER (PARTITION BY icao24 ORDER BY fetched_at) AS n
    FROM linked
)
SELECT icao24, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, callsign,
    count(*) AS positions, coalesce(sum(step_km) FILTER (continues), 0) AS distance_km,
    max(baro_altitude) AS max_altitude_m
FROM numbered
GROUP BY icao24, n, callsign
