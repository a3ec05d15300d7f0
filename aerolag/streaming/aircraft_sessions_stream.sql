WITH linked AS (
    SELECT *, coalesce(fetched_at <= INTERVAL 150 MINUTES
        + lag(fetched_at) OVER (PARTITION BY icao24 ORDER BY fetched_at), false) AS continues
    FROM {{ positions }}
    WHERE icao24 IS NOT NULL
), numbered AS (
    SELECT *, count_if(NOT continues) OVER (PARTITION BY icao24 ORDER BY fetched_at) AS n
    FROM linked
)
SELECT icao24, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(DISTINCT fetched_at) AS sightings, count(DISTINCT callsign) AS callsigns
FROM numbered
GROUP BY icao24, n
