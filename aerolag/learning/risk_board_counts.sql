-- The risk board without the model's probabilities.
WITH ingested AS MATERIALIZED ({{ live_flights_ingest }}),
known AS (WITH live_flights AS (FROM ingested) FROM {{ live_flight_history }}),
observed AS (
    SELECT airport_code, fetched_at, min(weather_main) AS weather_main
    FROM {{ weather_ingest }}
    GROUP BY ALL
),
tracked AS (
    SELECT airline_iata AS airline, usual_origin AS airport, weather_main AS weather, fetched_at
    FROM known
    JOIN (SELECT callsign, max(fetched_at) AS seen_at FROM ingested GROUP BY ALL) USING (callsign)
    LEFT JOIN observed
        ON airport_code = usual_origin AND fetched_at BETWEEN seen_at - INTERVAL 3 HOUR AND seen_at
    QUALIFY row_number() OVER (PARTITION BY callsign ORDER BY fetched_at DESC) = 1
)
SELECT dimension, dimension_value, count(*) AS tracked_flights,
    count(fetched_at) AS observed_flights
FROM (UNPIVOT tracked ON airline, airport, weather INTO NAME dimension VALUE dimension_value)
GROUP BY ALL
