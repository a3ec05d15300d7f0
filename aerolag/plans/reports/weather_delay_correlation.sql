WITH readings AS (
    SELECT unnest(['temp_f', 'visibility_m', 'wind_speed_mph', 'wind_gust_mph', 'rain_1h_mm',
        'snow_1h_mm']) AS reading
), pairs AS (
    UNPIVOT {{ flights_with_weather }}
    ON temp_f, visibility_m, wind_speed_mph, wind_gust_mph, rain_1h_mm, snow_1h_mm
    INTO NAME reading VALUE amount
)
SELECT reading, count(amount) AS paired_flights,
    nullif(corr(amount, is_delayed), 'NaN'::DOUBLE) AS corr_is_delayed,
    nullif(corr(amount, delay_minutes), 'NaN'::DOUBLE) AS corr_delay_minutes
FROM readings
LEFT JOIN pairs USING (reading)
GROUP BY reading
