SELECT * EXCLUDE (airline, origin_airport, destination_airport),
    nullif(upper(regexp_replace(COLUMNS('^(airline|origin_airport|destination_airport)$'),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS '\1'
FROM flights
