SELECT * EXCLUDE (response_id, vector_no, started_at)
FROM {{ positions }}
QUALIFY fetched_at >= max(fetched_at) OVER () - INTERVAL 24 HOURS
