SELECT airport_code, window_start, count(*) AS observations, avg(temp_f) AS avg_temp_f,
    max(wind_speed_mph) AS max_wind_mph, min(visibility_m) AS min_visibility_m,
    max(rain_1h_mm) AS max_rain_1h_mm
FROM (
    SELECT *,
        to_timestamp((floor(epoch(fetched_at) / 3600) - unnest([0, 1, 2])) * 3600) AS window_start
    FROM {{ first_landed_observations }}
)
GROUP BY ALL
