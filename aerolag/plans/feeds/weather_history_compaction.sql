SELECT DISTINCT * FROM weather_current
