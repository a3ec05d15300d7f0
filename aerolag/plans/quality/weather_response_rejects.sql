SELECT response_id, airport_code, fetched_at, status, reason
FROM {{ judged_weather_responses }}
WHERE reason IS NOT NULL
