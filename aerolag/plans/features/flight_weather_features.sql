SELECT record_id, origin_airport, is_delayed, scheduled_utc, observed_at, temp_f, visibility_m,
    wind_speed_mph, wind_gust_mph, rain_1h_mm, snow_1h_mm, weather_main
FROM {{ flights_with_weather }}
