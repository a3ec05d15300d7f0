WITH causes AS (
    SELECT airline_iata, year, month,
        unnest(['weather', 'airline', 'late_aircraft', 'air_system']) AS cause,
        unnest([weather_delay_min, airline_delay_min, late_aircraft_delay_min,
            air_system_delay_min]) AS minutes
    FROM {{ stg_flights }}
    WHERE airline_iata IS NOT NULL
), totals AS (
    SELECT airline_iata, year, month, cause, count(*) FILTER (minutes > 0) AS affected_flights,
        coalesce(sum(minutes) FILTER (minutes > 0), 0) AS cause_minutes
    FROM causes
    GROUP BY ALL
)
SELECT *,
    cause_minutes / nullif(sum(cause_minutes) OVER (PARTITION BY airline_iata, year, month), 0)
        AS share
FROM totals
