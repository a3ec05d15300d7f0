SELECT * FROM weather_current
UNION ALL
SELECT * EXCLUDE (response_id, started_at) FROM {{ observations }}
