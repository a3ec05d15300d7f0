WITH bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM weather_responses
)
SELECT *, CASE
    WHEN airport_code NOT IN (SELECT airport_code FROM monitored_airports)
        THEN 'unmonitored_airport'
    WHEN status IS NULL OR status >= 400 THEN 'failed_call'
    WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
    WHEN json_type(body, '$.main') IS DISTINCT FROM 'OBJECT'
        OR json_type(body, '$.wind') IS DISTINCT FROM 'OBJECT'
        OR json_type(body, '$.clouds') IS DISTINCT FROM 'OBJECT' THEN 'missing_section'
    WHEN json_type(body, '$.weather[0]') IS DISTINCT FROM 'OBJECT' THEN 'no_condition'
    WHEN json_type(body, '$.rain') <> 'OBJECT' OR json_type(body, '$.snow') <> 'OBJECT'
        THEN 'bad_precipitation'
    END AS reason
FROM bodies
