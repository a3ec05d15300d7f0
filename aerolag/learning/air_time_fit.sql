WITH used AS (
    SELECT airline_iata, distance_miles AS x, air_time_min AS y
    FROM {{ stg_flights }}
    WHERE airline_iata IS NOT NULL AND x > 0 AND y > 0
), lines AS (
    SELECT airline_iata, regr_intercept(y, x) AS base_minutes, regr_slope(y, x) AS minutes_per_mile
    FROM used
    GROUP BY ALL
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1
)
SELECT airline_iata, count(*) AS fitted_flights, base_minutes, minutes_per_mile,
    round(sqrt(avg((y - base_minutes - minutes_per_mile * x) ** 2)), 6) AS rmse_minutes
FROM used
LEFT JOIN lines USING (airline_iata)
GROUP BY airline_iata, base_minutes, minutes_per_mile
