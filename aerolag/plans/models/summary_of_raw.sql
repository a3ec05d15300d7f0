SELECT dimension, dimension_value, count(*) AS total_flights,
    CAST(sum(is_delayed) AS BIGINT) AS delayed_flights,
    (2000 * delayed_flights + total_flights) // (2 * total_flights) / 10 AS delay_rate_pct,
    round(10 * sum(departure_delay_min) / count(departure_delay_min)) / 10 + 0 AS avg_delay_min
FROM {{ dimension_members }}
GROUP BY dimension, dimension_value
ORDER BY dimension, delay_rate_pct DESC, dimension_value
