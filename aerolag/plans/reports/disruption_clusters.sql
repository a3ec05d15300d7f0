WITH RECURSIVE dated AS ({{ dated_departures }}), disrupted AS (
    SELECT flight_date, origin_airport AS airport_code, avg(delay_minutes) AS avg_delay_minutes
    FROM dated
    GROUP BY ALL
    HAVING avg(delay_minutes) >= 15
), links AS (
    SELECT DISTINCT flight_date, unnest([origin_airport, destination_airport]) AS here,
        unnest([destination_airport, origin_airport]) AS there
    FROM dated
    WHERE (flight_date, origin_airport) IN (SELECT flight_date, airport_code FROM disrupted)
        AND (flight_date, destination_airport) IN (SELECT flight_date, airport_code FROM disrupted)
), reached AS (
    SELECT flight_date, airport_code, airport_code AS here FROM disrupted
    UNION
    SELECT flight_date, airport_code, there FROM reached JOIN links USING (flight_date, here)
)
SELECT flight_date, airport_code, avg_delay_minutes, min(here) AS cluster_code,
    count(*) AS cluster_size
FROM disrupted
JOIN reached USING (flight_date, airport_code)
GROUP BY ALL
