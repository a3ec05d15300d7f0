WITH bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM state_responses
    WHERE status < 400
), lists AS (
    SELECT *, json_extract(body, '$.states[*]') AS states FROM bodies
), elements AS (
    SELECT response_id, started_at, fetched_at,
        unnest(states) AS vector, generate_subscripts(states, 1)::INTEGER AS vector_no
    FROM lists
)
SELECT response_id, vector_no, started_at, fetched_at,
    CASE WHEN json_type(vector, '$[0]') = 'VARCHAR'
        THEN TRY_CAST(vector ->> 0 AS VARCHAR) END AS icao24,
    CASE WHEN json_type(vector, '$[1]') = 'VARCHAR'
        THEN TRY_CAST(vector ->> 1 AS VARCHAR) END AS callsign,
    CASE WHEN json_type(vector, '$[2]') = 'VARCHAR'
        THEN TRY_CAST(vector ->> 2 AS VARCHAR) END AS origin_country,
    CASE WHEN json_type(vector, '$[3]') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(vector ->> 3 AS BIGINT) END AS time_position,
    CASE WHEN json_type(vector, '$[4]') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(vector ->> 4 AS BIGINT) END AS last_contact,
    CASE WHEN json_type(vector, '$[5]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(vector ->> 5 AS DOUBLE) END AS longitude,
    CASE WHEN json_type(vector, '$[6]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(vector ->> 6 AS DOUBLE) END AS latitude,
    CASE WHEN json_type(vector, '$[7]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(vector ->> 7 AS DOUBLE) END AS baro_altitude,
    CASE WHEN json_type(vector, '$[8]') = 'BOOLEAN'
        THEN TRY_CAST(vector ->> 8 AS BOOLEAN) END AS on_ground,
    CASE WHEN json_type(vector, '$[9]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(vector ->> 9 AS DOUBLE) END AS velocity,
    CASE WHEN json_type(vector, '$[10]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(vector ->> 10 AS DOUBLE) END AS true_track,
    CASE WHEN json_type(vector, '$[11]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(vector ->> 11 AS DOUBLE) END AS vertical_rate,
    CASE WHEN json_type(vector, '$[12]') = 'ARRAY'
        THEN TRY_CAST(vector ->> 12 AS INTEGER[]) END AS sensors,
    CASE WHEN json_type(vector, '$[13]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(vector ->> 13 AS DOUBLE) END AS geo_altitude,
    CASE WHEN json_type(vector, '$[14]') = 'VARCHAR'
        THEN TRY_CAST(vector ->> 14 AS VARCHAR) END AS squawk,
    CASE WHEN json_type(vector, '$[15]') = 'BOOLEAN'
        THEN TRY_CAST(vector ->> 15 AS BOOLEAN) END AS spi,
    CASE WHEN json_type(vector, '$[16]') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(vector ->> 16 AS INTEGER) END AS position_source,
    coalesce(latitude BETWEEN 24.396308 AND 49.384358
        AND longitude BETWEEN -125.0 AND -66.93457, false) AS in_box,
    regexp_replace(callsign, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS stripped
FROM elements
WHERE json_type(vector) = 'ARRAY'
