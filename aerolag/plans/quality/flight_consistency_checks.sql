WITH checked AS (
    SELECT record_id,
        year + month + day IS NOT NULL AND flight_date IS NULL AS calendar_date,
        isodow(flight_date) <> day_of_week AS weekday,
        scheduled_departure IS NOT NULL AND clock_minutes IS NULL AS scheduled_clock,
        air_time <= 0 AS air_time_positive,
        abs(taxi_out::DOUBLE + air_time + taxi_in - elapsed_time) > 0.5 AS elapsed_sum,
        abs(air_system_delay::DOUBLE + security_delay + airline_delay + late_aircraft_delay
            + weather_delay - arrival_delay) > 0.5 AS cause_sum
    FROM {{ schedule_times }}
)
SELECT record_id, rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (record_id)) INTO NAME rule VALUE broken)
WHERE broken
