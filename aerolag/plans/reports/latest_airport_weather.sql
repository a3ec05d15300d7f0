WITH latest AS (
    SELECT *, (epoch_us(max(fetched_at) OVER ()) - epoch_us(fetched_at)) // 1000000 AS age_seconds
    FROM weather_current
    QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY fetched_at DESC) = 1
)
SELECT * FROM (SELECT airport_code FROM monitored_airports) LEFT JOIN latest USING (airport_code)
