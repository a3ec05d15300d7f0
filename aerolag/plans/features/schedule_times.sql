-- Every raw flight with its date, its clock in minutes and its scheduled departure in UTC.
SELECT *,
    try(make_date(year, month, day)) AS flight_date,
    CASE WHEN regexp_full_match(scheduled_departure, '[0-9]{1,4}')
        THEN CAST(scheduled_departure AS INTEGER) END AS hhmm,
    CASE WHEN hhmm % 100 < 60 AND hhmm <= 2400 THEN hhmm // 100 * 60 + hhmm % 100 END
        AS clock_minutes,
    timezone('UTC', flight_date + to_minutes(clock_minutes - 60 * offset_hours)) AS scheduled_utc
FROM flights
LEFT JOIN (SELECT iata_code, min(utc_offset_hours) AS offset_hours FROM airports GROUP BY ALL)
    ON iata_code = trim(origin_airport, ' ')
