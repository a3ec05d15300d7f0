WITH observed AS (
    SELECT DISTINCT airport_code, fetched_at, coalesce(visibility_m < 1600 OR wind_speed_mph >= 25
        OR weather_main IN ('Thunderstorm', 'Snow'), false) AS bad
    FROM weather_current
), linked AS (
    SELECT *, coalesce(lag(bad) OVER polled
        AND fetched_at <= lag(fetched_at) OVER polled + INTERVAL 90 MINUTES, false) AS continues
    FROM observed
    WINDOW polled AS (PARTITION BY airport_code ORDER BY fetched_at)
), numbered AS (
    SELECT *, count_if(NOT continues) OVER (PARTITION BY airport_code ORDER BY fetched_at) AS n
    FROM linked
    WHERE bad
), spells AS (
    SELECT airport_code, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
        count(*) AS observations
    FROM numbered
    GROUP BY airport_code, n
)
SELECT spells.*, count(record_id) AS scheduled_flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER (cancelled = 0 AND departure_delay >= 15) AS delayed_flights
FROM spells
LEFT JOIN (FROM {{ schedule_times }} WHERE cancelled IN (0, 1))
    ON trim(origin_airport, ' ') = airport_code
    AND scheduled_utc >= first_seen AND scheduled_utc < last_seen + INTERVAL 1 HOUR
GROUP BY ALL
