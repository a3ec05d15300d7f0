WITH legs AS (
    FROM {{ timed_flights }}
    WHERE tail_number <> '' AND scheduled_utc IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY tail_number, scheduled_utc)
), linked AS (
    SELECT *, coalesce(is_delayed = 1 AND lag(is_delayed) OVER flown = 1
        AND scheduled_utc <= lag(scheduled_utc) OVER flown + INTERVAL 24 HOURS
        AND origin_airport = lag(destination_airport) OVER flown
        AND late_aircraft_delay_min > 0, false) AS continues
    FROM legs
    WINDOW flown AS (PARTITION BY tail_number ORDER BY scheduled_utc)
), numbered AS (
    SELECT *, count_if(NOT continues) OVER (PARTITION BY tail_number ORDER BY scheduled_utc) AS n
    FROM linked
)
SELECT max(record_id) FILTER (NOT continues) AS root_record_id, tail_number,
    max(origin_airport) FILTER (NOT continues) AS root_airport,
    max(delay_minutes) FILTER (NOT continues) AS root_delay_min,
    count(*) AS legs, sum(late_aircraft_delay_min) FILTER (continues) AS knock_on_minutes
FROM numbered
GROUP BY tail_number, n
HAVING count(*) >= 2
