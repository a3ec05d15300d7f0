SELECT trim(airline, ' ') AS airline_iata, CASE
    WHEN cancelled = 1 THEN 'cancelled'
    WHEN cancelled IS DISTINCT FROM 0 THEN 'unknown_status'
    WHEN year IS NULL THEN 'no_year'
    WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'bad_month'
    WHEN day IS NULL OR day NOT BETWEEN 1 AND 31 THEN 'bad_day'
    ELSE 'kept' END AS outcome,
    count(*) AS row_count, count(*) FILTER (departure_delay >= 15) AS delayed_flights,
    avg(departure_delay) AS avg_departure_delay
FROM flights
GROUP BY ALL
