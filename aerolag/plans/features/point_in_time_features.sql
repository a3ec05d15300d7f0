SELECT record_id, is_delayed,
    if(airline_iata IS NULL, NULL, count(*) OVER airline) AS airline_prior_flights,
    if(airline_iata IS NULL, NULL, avg(is_delayed) OVER airline) AS airline_delay_rate,
    if(origin_airport IS NULL, NULL, count(*) OVER origin) AS origin_prior_flights,
    if(origin_airport IS NULL, NULL, avg(is_delayed) OVER origin) AS origin_delay_rate,
    if(no_route, NULL, count(*) OVER route) AS route_prior_flights,
    if(no_route, NULL, avg(is_delayed) OVER route) AS route_delay_rate
FROM (
    SELECT *, year * 10000 + month * 100 + day AS date_number,
        origin_airport IS NULL OR destination_airport IS NULL AS no_route
    FROM {{ stg_flights }}
)
WINDOW
    airline AS (PARTITION BY airline_iata
        ORDER BY date_number RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    origin AS (PARTITION BY origin_airport
        ORDER BY date_number RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    route AS (PARTITION BY origin_airport, destination_airport
        ORDER BY date_number RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
