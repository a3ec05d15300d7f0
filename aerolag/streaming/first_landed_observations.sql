SELECT *
FROM {{ observations }}
QUALIFY response_id = min(response_id) OVER (PARTITION BY airport_code, fetched_at)
