SELECT staged.*, scheduled_time, scheduled_utc,
    scheduled_utc + to_minutes(floor(departure_delay)::BIGINT) AS departed_utc,
    scheduled_utc + to_minutes(floor(scheduled_time)::BIGINT + floor(arrival_delay)::BIGINT)
        AS arrived_utc
FROM {{ stg_flights }} AS staged
JOIN {{ schedule_times }} AS times USING (record_id)
