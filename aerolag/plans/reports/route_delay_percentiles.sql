SELECT origin_airport, destination_airport, count(*) AS measured_flights,
    round(quantile_cont(departure_delay_min, 0.5), 4) + 0 AS p50_delay_min,
    round(quantile_cont(departure_delay_min, 0.9), 4) + 0 AS p90_delay_min,
    round(quantile_cont(departure_delay_min, 0.99), 4) + 0 AS p99_delay_min,
    max(departure_delay_min) AS max_delay_min
FROM {{ stg_flights }}
WHERE COLUMNS('^(origin_airport|destination_airport|departure_delay_min)$') IS NOT NULL
GROUP BY ALL
