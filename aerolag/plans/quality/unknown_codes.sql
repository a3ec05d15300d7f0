WITH uses AS (
    UNPIVOT (SELECT record_id, airline, origin_airport, destination_airport FROM flights)
    ON airline, origin_airport, destination_airport INTO NAME column_name VALUE padded
)
SELECT column_name, trim(padded, ' ') AS code, count(*) AS row_count,
    min(record_id) AS first_record_id
FROM uses
WHERE NOT if(column_name = 'airline',
    EXISTS (FROM airlines WHERE iata_code = trim(padded, ' ')),
    EXISTS (FROM airports WHERE iata_code = trim(padded, ' ')))
GROUP BY ALL
