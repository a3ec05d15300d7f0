SELECT airport_code, fetched_at, temp_f,
    median(temp_f) OVER (PARTITION BY airport_code, (fetched_at AT TIME ZONE 'UTC')::DATE)
        AS median_temp_f
FROM (SELECT DISTINCT * FROM weather_current)
QUALIFY abs(temp_f - median_temp_f) > 50
