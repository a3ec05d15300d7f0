SELECT airport_code, fetched_at AS changed_at, weather_main AS new_condition,
    lag(fetched_at) OVER observed AS previous_at,
    lag(weather_main) OVER observed AS previous_condition
FROM {{ first_landed_observations }}
WHERE weather_main IS NOT NULL
WINDOW observed AS (PARTITION BY airport_code ORDER BY fetched_at)
QUALIFY new_condition <> previous_condition
