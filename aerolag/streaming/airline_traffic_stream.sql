SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, airline_icao,
    count(DISTINCT icao24) AS aircraft, count(*) AS positions, avg(velocity) AS avg_velocity
FROM (SELECT DISTINCT * EXCLUDE (response_id, vector_no, started_at) FROM {{ positions }})
WHERE icao24 IS NOT NULL
GROUP BY ALL
