WITH history AS ({{ stg_flights }}), callsigns AS (
    SELECT DISTINCT callsign,
        (SELECT min(iata_code) FROM airlines WHERE icao_code = callsign[1:3]) AS airline_iata,
        CASE WHEN regexp_full_match(callsign[4:], '[0-9]{1,9}')
            THEN CAST(callsign[4:] AS INTEGER) END AS flight_number
    FROM live_flights
), by_airline AS (
    SELECT airline_iata, avg(is_delayed) AS airline_delay_rate FROM history GROUP BY ALL
), by_flight AS (
    SELECT airline_iata, flight_number, count(*) AS n, avg(is_delayed) AS past_delay_rate
    FROM history GROUP BY ALL
), usual AS (
    SELECT airline_iata, flight_number, origin_airport, destination_airport
    FROM history
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY airline_iata, flight_number
        ORDER BY count(*) DESC, origin_airport, destination_airport) = 1
)
SELECT callsigns.*, airline_delay_rate, coalesce(n, 0) AS past_flights, past_delay_rate,
    origin_airport AS usual_origin, destination_airport AS usual_destination
FROM callsigns
LEFT JOIN by_airline USING (airline_iata)
LEFT JOIN by_flight USING (airline_iata, flight_number)
LEFT JOIN usual USING (airline_iata, flight_number)
