SELECT 'flights' AS table_name, count(*) AS row_count, avg(departure_delay) AS avg_departure_delay,
    CAST(sum(if(departure_delay >= 15, 1, 0)) AS BIGINT) AS delayed_flights
FROM flights
UNION ALL SELECT 'airlines', count(*), NULL, NULL FROM airlines
UNION ALL SELECT 'airports', count(*), NULL, NULL FROM airports
UNION ALL SELECT 'weather_current', count(*), NULL, NULL FROM weather_current
UNION ALL SELECT 'live_flights', count(*), NULL, NULL FROM live_flights
