WITH raw AS (FROM flights)
SELECT CAST(grouping(airline_iata, time_of_day, is_weekend, distance_category) AS INTEGER)
        AS rolled_up,
    airline_iata, time_of_day, is_weekend, distance_category, count(*) AS total_flights,
    count(*) FILTER (is_delayed = 1) AS delayed_flights, avg(is_delayed) AS delay_rate,
    avg(departure_delay_min) AS avg_delay_min
FROM {{ bucketed_flights }}
GROUP BY CUBE (airline_iata, time_of_day, is_weekend, distance_category)
HAVING count(*) > 0
