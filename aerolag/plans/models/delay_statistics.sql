WITH members AS (
    SELECT *, unnest([
        {group_name: 'airline', group_value: airline_iata, route_destination: ''},
        ('origin', origin_airport, ''),
        ('route', origin_airport, destination_airport),
        ('hour', CAST(scheduled_hour AS VARCHAR), ''),
        ('month', CAST(month AS VARCHAR), ''),
        ('dow', CAST(day_of_week AS VARCHAR), '')
    ], recursive := true)
    FROM {{ stg_flights }}
)
SELECT group_name, group_value, route_destination, count(*) AS total_flights,
    avg(is_delayed) AS delay_rate, avg(departure_delay_min) AS avg_delay_min,
    avg(air_time_min) AS avg_air_time_min
FROM members
WHERE group_value IS NOT NULL AND route_destination IS NOT NULL
GROUP BY ALL
