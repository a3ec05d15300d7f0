SELECT airport_code,
    lag(fetched_at) OVER (PARTITION BY airport_code ORDER BY fetched_at) AS gap_start,
    fetched_at AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes
FROM (SELECT DISTINCT airport_code, fetched_at FROM weather_current)
QUALIFY gap_end > gap_start + INTERVAL 90 MINUTES
