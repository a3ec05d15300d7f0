SELECT record_id, origin_airport, scheduled_utc, departed_utc, arrived_utc FROM {{ timed_flights }}
