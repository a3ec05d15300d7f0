WITH used AS (
    SELECT *, avg(is_delayed) OVER (PARTITION BY origin_airport) AS usual_rate
    FROM {{ flights_with_weather }}
    WHERE weather_main IS NOT NULL
)
SELECT origin_airport, weather_main, count(*) AS total_flights,
    count(*) FILTER (is_delayed = 1) AS delayed_flights, avg(is_delayed) AS delay_rate,
    avg(departure_delay_min) AS avg_delay_min, delay_rate / nullif(max(usual_rate), 0) AS lift
FROM used
GROUP BY origin_airport, weather_main
