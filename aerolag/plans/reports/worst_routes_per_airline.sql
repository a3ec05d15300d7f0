SELECT airline_iata,
    CAST(row_number() OVER (PARTITION BY airline_iata
        ORDER BY sum(delay_minutes) DESC, origin_airport, destination_airport) AS INTEGER)
        AS route_rank,
    origin_airport, destination_airport, count(*) AS total_flights, avg(is_delayed) AS delay_rate,
    sum(delay_minutes) AS total_delay_minutes
FROM {{ stg_flights }}
WHERE airline_iata IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY airline_iata, origin_airport, destination_airport
QUALIFY route_rank <= 10
