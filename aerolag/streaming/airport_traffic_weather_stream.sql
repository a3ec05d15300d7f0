WITH traffic AS (
    SELECT airport_code, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
        count(DISTINCT icao24) AS aircraft
    FROM {{ positions }} AS seen
    JOIN monitored_airports AS site ON 100 >= 2 * 6371 * asin(sqrt(
        sin(radians(site.latitude - seen.latitude) / 2) ** 2
        + cos(radians(seen.latitude)) * cos(radians(site.latitude))
        * sin(radians(site.longitude - seen.longitude) / 2) ** 2))
    GROUP BY ALL
), weather AS (
    SELECT airport_code, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
        count(DISTINCT fetched_at) AS polls, max(wind_speed_mph) AS max_wind_mph,
        min(visibility_m) AS min_visibility_m
    FROM {{ observations }}
    GROUP BY ALL
)
SELECT airport_code, hour_start, coalesce(aircraft, 0) AS nearby_aircraft,
    coalesce(polls, 0) AS observations, max_wind_mph, min_visibility_m
FROM traffic
FULL JOIN weather USING (airport_code, hour_start)
