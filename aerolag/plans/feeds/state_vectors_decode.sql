SELECT * EXCLUDE (started_at, stripped) FROM {{ state_vectors }}
