SELECT * EXCLUDE (response_id, started_at) FROM {{ observations }}
