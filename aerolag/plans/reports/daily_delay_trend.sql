WITH dated AS ({{ dated_departures }}), aged AS (
    SELECT today.origin_airport, today.flight_date, is_delayed,
        today.flight_date - flight.flight_date AS age
    FROM (SELECT DISTINCT origin_airport, flight_date FROM dated) AS today
    JOIN dated AS flight USING (origin_airport)
    WHERE age BETWEEN 0 AND 28
)
SELECT origin_airport, flight_date,
    count(*) FILTER (age = 0) AS total_flights, avg(is_delayed) FILTER (age = 0) AS delay_rate,
    count(*) FILTER (age < 7) AS week_flights, avg(is_delayed) FILTER (age < 7) AS week_delay_rate,
    avg(is_delayed) FILTER (age > 0) AS baseline_delay_rate
FROM aged
GROUP BY ALL
