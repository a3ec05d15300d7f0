SELECT origin_airport,
    origin_airport IN (SELECT airport_code FROM monitored_airports) AS is_monitored,
    count(*) AS total_flights, count(scheduled_utc) AS timed_flights,
    count(observed_at) AS observed_flights, count(observed_at) / count(*) AS coverage
FROM {{ flights_with_weather }}
WHERE origin_airport IS NOT NULL
GROUP BY origin_airport
