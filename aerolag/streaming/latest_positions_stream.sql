SELECT * EXCLUDE (response_id, vector_no, started_at)
FROM {{ positions }}
WHERE icao24 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY icao24 ORDER BY fetched_at DESC, response_id DESC, vector_no DESC) = 1
