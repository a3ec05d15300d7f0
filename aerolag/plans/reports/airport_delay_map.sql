WITH staged AS ({{ stg_flights }}), leaving AS (
    SELECT origin_airport AS airport_code, count(*) AS n, avg(is_delayed) AS rate
    FROM staged GROUP BY ALL
), landing AS (
    SELECT destination_airport AS airport_code, count(*) AS n,
        avg(if(arrival_delay_min >= 15, 1, 0)) AS rate
    FROM staged GROUP BY ALL
), places AS (
    SELECT iata_code AS airport_code, min(airport) AS airport_name, min(latitude) AS latitude,
        min(longitude) AS longitude
    FROM airports GROUP BY ALL
)
SELECT airport_code, airport_name, latitude, longitude,
    coalesce(leaving.n, 0) AS departures, coalesce(landing.n, 0) AS arrivals,
    leaving.rate AS departure_delay_rate, landing.rate AS arrival_delay_rate
FROM leaving
FULL JOIN landing USING (airport_code)
LEFT JOIN places USING (airport_code)
WHERE airport_code IS NOT NULL
