SELECT response_id, started_at, airport_code, fetched_at,
    CASE WHEN json_type(body, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(body ->> '$.main.temp' AS DOUBLE) END AS temp_f,
    CASE WHEN json_type(body, '$.main.humidity') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(body ->> '$.main.humidity' AS BIGINT) END AS humidity_pct,
    CASE WHEN json_type(body, '$.main.pressure') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(body ->> '$.main.pressure' AS BIGINT) END AS pressure_hpa,
    CASE WHEN json_type(body, '$.visibility') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(body ->> '$.visibility' AS BIGINT) END AS visibility_m,
    CASE WHEN json_type(body, '$.wind.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(body ->> '$.wind.speed' AS DOUBLE) END AS wind_speed_mph,
    CASE WHEN json_type(body, '$.wind.gust') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(body ->> '$.wind.gust' AS DOUBLE) END AS wind_gust_mph,
    CASE WHEN json_type(body, '$.wind.deg') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(body ->> '$.wind.deg' AS BIGINT) END AS wind_deg,
    CASE WHEN json_type(body, '$.clouds.all') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(body ->> '$.clouds.all' AS BIGINT) END AS cloud_pct,
    CASE WHEN json_type(body, '$.weather[0].main') = 'VARCHAR'
        THEN TRY_CAST(body ->> '$.weather[0].main' AS VARCHAR) END AS weather_main,
    CASE WHEN json_type(body, '$.weather[0].description') = 'VARCHAR'
        THEN TRY_CAST(body ->> '$.weather[0].description' AS VARCHAR) END AS weather_desc,
    CASE WHEN json_type(body, '$.rain.1h') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(body ->> '$.rain.1h' AS DOUBLE)
        WHEN json_type(body, '$.rain.1h') IS NULL THEN 0.0 END AS rain_1h_mm,
    CASE WHEN json_type(body, '$.snow.1h') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(body ->> '$.snow.1h' AS DOUBLE)
        WHEN json_type(body, '$.snow.1h') IS NULL THEN 0.0 END AS snow_1h_mm
FROM {{ judged_weather_responses }}
WHERE reason IS NULL
