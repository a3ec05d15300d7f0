SELECT *, try(make_date(year, month, day)) AS flight_date
FROM {{ stg_flights }}
WHERE origin_airport IS NOT NULL AND flight_date IS NOT NULL
