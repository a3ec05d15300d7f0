SELECT origin_airport, destination_airport, count(*) AS estimated_delayed_flights,
    CAST(sum(count(*)) OVER () AS BIGINT) AS all_delayed_flights
FROM {{ stg_flights }}
WHERE is_delayed = 1 AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY origin_airport, destination_airport
QUALIFY estimated_delayed_flights * 1000 >= all_delayed_flights
