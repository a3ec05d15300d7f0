WITH departures AS (
    SELECT record_id, origin_airport, is_delayed,
        epoch(scheduled_utc) / 60 AS scheduled, epoch(departed_utc) / 60 AS departed
    FROM {{ timed_flights }}
    WHERE scheduled_utc IS NOT NULL
), pairs AS (
    SELECT flight.record_id, other.is_delayed, other.record_id <> flight.record_id AS is_other,
        abs(other.scheduled - flight.scheduled) <= 30 AS nearby,
        flight.scheduled - other.departed BETWEEN 1 AND 120 AS recent
    FROM departures AS flight
    JOIN departures AS other USING (origin_airport)
    WHERE nearby OR recent
)
SELECT record_id, count(*) FILTER (is_other AND nearby) AS nearby_departures,
    count(*) FILTER (is_other AND recent) AS recent_departures,
    avg(is_delayed) FILTER (is_other AND recent) AS recent_delay_rate
FROM pairs
GROUP BY record_id
