SELECT trim(origin_airport, ' ') AS origin_airport, year::INTEGER AS year, month::INTEGER AS month,
    count(*) AS scheduled_flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER (cancelled = 0 AND diverted = 1) AS diverted_flights,
    cancelled_flights / scheduled_flights AS cancellation_rate,
    count(*) FILTER (cancelled = 1 AND cancellation_reason = 'A') AS by_carrier,
    count(*) FILTER (cancelled = 1 AND cancellation_reason = 'B') AS by_weather,
    count(*) FILTER (cancelled = 1 AND cancellation_reason = 'C') AS by_air_system,
    count(*) FILTER (cancelled = 1 AND cancellation_reason = 'D') AS by_security,
    cancelled_flights - by_carrier - by_weather - by_air_system - by_security AS by_unknown
FROM flights
WHERE cancelled IN (0, 1) AND year IS NOT NULL AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
    AND origin_airport IS NOT NULL
GROUP BY 1, 2, 3
