WITH probe AS (
    FROM flights
    WHERE COLUMNS('^(airline|origin_airport|destination_airport|year|month|day)$') IS NOT NULL
    ORDER BY record_id
    LIMIT 1
), tested AS (
    SELECT departure_delay,
        unnest(['airline', 'origin', 'destination', 'date', 'delayed']) AS lookup,
        unnest([
            airline = (SELECT airline FROM probe),
            origin_airport = (SELECT origin_airport FROM probe),
            destination_airport = (SELECT destination_airport FROM probe),
            [year, month, day] = (SELECT [year, month, day] FROM probe),
            departure_delay >= 15
        ]) AS selected
    FROM flights
    WHERE EXISTS (FROM probe)
)
SELECT lookup, count(*) FILTER (selected) AS total_flights,
    count(*) FILTER (selected AND departure_delay >= 15) AS delayed_flights,
    avg(departure_delay) FILTER (selected) AS avg_departure_delay
FROM tested
GROUP BY lookup
