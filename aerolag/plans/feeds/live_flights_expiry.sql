SELECT *
FROM live_flights
WHERE fetched_at >= (SELECT max(fetched_at) FROM live_flights) - INTERVAL 24 HOURS
