WITH timed AS ({{ timed_flights }}), matched AS (
    SELECT record_id, scheduled_utc AS asked_at, weather.*
    FROM timed
    ASOF JOIN (SELECT DISTINCT * FROM weather_current) AS weather
        ON airport_code = origin_airport AND scheduled_utc >= fetched_at
)
SELECT timed.*, fetched_at AS observed_at, temp_f, visibility_m, wind_speed_mph, wind_gust_mph,
    rain_1h_mm, snow_1h_mm, weather_main
FROM timed
LEFT JOIN (FROM matched WHERE asked_at <= fetched_at + INTERVAL 3 HOURS) USING (record_id)
