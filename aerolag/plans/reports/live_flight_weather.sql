WITH nearest AS (
    SELECT icao24, fetched_at, (
        SELECT min({
            distance_km: 2 * 6371 * asin(sqrt(
                sin(radians(site.latitude - seen.latitude) / 2) ** 2
                + cos(radians(seen.latitude)) * cos(radians(site.latitude))
                * sin(radians(site.longitude - seen.longitude) / 2) ** 2)),
            airport_code: airport_code})
        FROM monitored_airports AS site) AS best
    FROM (SELECT DISTINCT * FROM live_flights) AS seen
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT icao24, nearest.fetched_at, best.airport_code, best.distance_km,
    weather.fetched_at AS observed_at, weather_main, wind_speed_mph, visibility_m
FROM nearest
LEFT JOIN weather_current AS weather ON weather.airport_code = best.airport_code
    AND weather.fetched_at BETWEEN nearest.fetched_at - INTERVAL 3 HOURS AND nearest.fetched_at
QUALIFY row_number() OVER (
    PARTITION BY icao24, nearest.fetched_at ORDER BY weather.fetched_at DESC) = 1
