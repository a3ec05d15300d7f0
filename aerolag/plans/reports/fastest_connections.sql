WITH RECURSIVE routes AS (
    SELECT origin_airport, destination_airport, avg(air_time_min + delay_minutes) AS cost
    FROM {{ stg_flights }}
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND air_time_min > 0
    GROUP BY ALL
), best (source_airport, target_airport, expected_minutes, fewest_legs)
USING KEY (source_airport, target_airport) AS (
    SELECT airport_code, airport_code, 0.0::DOUBLE, 0 FROM monitored_airports
    UNION ALL
    SELECT best.source_airport, destination_airport,
        least(min(best.expected_minutes + cost), min(known.expected_minutes)),
        least(min(best.fewest_legs + 1), min(known.fewest_legs))
    FROM best
    JOIN routes ON origin_airport = best.target_airport
    LEFT JOIN recurring.best AS known
        ON known.source_airport = best.source_airport AND known.target_airport = destination_airport
    GROUP BY 1, 2
    HAVING coalesce(min(best.expected_minutes + cost) < min(known.expected_minutes)
        OR min(best.fewest_legs + 1) < min(known.fewest_legs), true)
)
SELECT * FROM best WHERE source_airport <> target_airport
