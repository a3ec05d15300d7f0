WITH legs AS (
    FROM {{ timed_flights }} WHERE tail_number <> '' AND scheduled_utc IS NOT NULL
)
SELECT leg.record_id, inbound.record_id AS inbound_record_id,
    inbound.arrival_delay_min AS inbound_arrival_delay_min,
    (epoch(leg.scheduled_utc) - epoch(inbound.scheduled_utc)) / 60 - inbound.scheduled_time
        AS planned_turn_min,
    CASE WHEN inbound.record_id IS NOT NULL
        THEN coalesce(inbound.destination_airport = leg.origin_airport, false) END AS same_airport
FROM legs AS leg
LEFT JOIN legs AS inbound ON inbound.tail_number = leg.tail_number
    AND epoch(leg.scheduled_utc) - epoch(inbound.scheduled_utc) BETWEEN 1 AND 24 * 3600
QUALIFY row_number() OVER (
    PARTITION BY leg.record_id ORDER BY inbound.scheduled_utc DESC, inbound.record_id DESC) = 1
