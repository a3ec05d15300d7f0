SELECT response_id, vector_no, started_at,
    icao24, upper(stripped) AS callsign, left(upper(stripped), 3) AS airline_icao,
    longitude, latitude, baro_altitude, geo_altitude, velocity, true_track, vertical_rate,
    on_ground, fetched_at
FROM {{ state_vectors }}
WHERE in_box AND NOT on_ground AND origin_country = 'United States' AND stripped <> ''
