WITH observed AS (
    SELECT DISTINCT *, timezone('UTC', fetched_at) AS clock, CAST(clock AS DATE) AS weather_date
    FROM weather_current
), hours AS (
    SELECT airport_code, weather_date, hour(clock), avg(rain_1h_mm) AS rain, avg(snow_1h_mm) AS snow
    FROM observed GROUP BY ALL
), fallen AS (
    SELECT airport_code, weather_date, sum(rain) AS rain_mm, sum(snow) AS snow_mm
    FROM hours GROUP BY ALL
), usual AS (
    SELECT airport_code, weather_date, weather_main AS usual_condition
    FROM observed
    WHERE weather_main IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY airport_code, weather_date ORDER BY count(*) DESC, weather_main) = 1
), days AS (
    SELECT airport_code, weather_date, count(*) AS observations, min(temp_f) AS min_temp_f,
        avg(temp_f) AS avg_temp_f, max(temp_f) AS max_temp_f, max(wind_speed_mph) AS max_wind_mph,
        min(visibility_m) AS min_visibility_m
    FROM observed GROUP BY ALL
)
SELECT *
FROM days
JOIN fallen USING (airport_code, weather_date)
LEFT JOIN usual USING (airport_code, weather_date)
