WITH runs AS (
    SELECT started_at FROM weather_responses UNION SELECT started_at FROM state_responses
), weather AS (
    SELECT started_at, count(*) AS n FROM {{ observations }} GROUP BY ALL
), live AS (
    SELECT started_at, count(*) AS n FROM {{ positions }} GROUP BY ALL
)
SELECT started_at, 'success' AS status, coalesce(weather.n, 0) AS weather_airports,
    (SELECT count(*) FROM monitored_airports) AS airports_total,
    coalesce(live.n, 0) AS flights_tracked
FROM runs
LEFT JOIN weather USING (started_at)
LEFT JOIN live USING (started_at)
