WITH appended AS (
    SELECT * EXCLUDE (response_id, vector_no, started_at) FROM {{ positions }}
)
SELECT *
FROM (FROM live_flights UNION ALL FROM appended)
WHERE coalesce(fetched_at >= (SELECT max(fetched_at) FROM appended) - INTERVAL 24 HOURS, true)
