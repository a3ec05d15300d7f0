-- The staged flights of raw with the statistics of the flights table.
WITH known AS (
    SELECT [group_name, group_value, route_destination] AS id, statistics AS figures
    FROM {{ delay_statistics }} AS statistics
), looked_up AS (
    SELECT *,
        (SELECT figures FROM known WHERE id = ['airline', airline_iata, '']) AS of_airline,
        (SELECT figures FROM known WHERE id = ['origin', origin_airport, '']) AS of_origin,
        (SELECT figures FROM known WHERE id = ['route', origin_airport, destination_airport])
            AS of_route,
        (SELECT figures FROM known WHERE id = ['hour', scheduled_hour::VARCHAR, '']) AS of_hour,
        (SELECT figures FROM known WHERE id = ['month', month::VARCHAR, '']) AS of_month,
        (SELECT figures FROM known WHERE id = ['dow', day_of_week::VARCHAR, '']) AS of_dow
    FROM {{ bucketed_flights }}
)
SELECT * EXCLUDE (of_airline, of_origin, of_route, of_hour, of_month, of_dow,
        time_of_day, is_weekend, distance_category),
    of_airline.delay_rate AS airline_delay_rate, of_airline.avg_delay_min AS airline_avg_delay_min,
    of_origin.delay_rate AS origin_delay_rate, of_origin.avg_delay_min AS origin_avg_delay_min,
    of_route.delay_rate AS route_delay_rate, of_route.avg_delay_min AS route_avg_delay_min,
    of_route.avg_air_time_min AS route_avg_air_time_min,
    of_route.total_flights AS route_total_flights,
    of_hour.delay_rate AS hour_delay_rate, of_month.delay_rate AS month_delay_rate,
    of_dow.delay_rate AS dow_delay_rate, time_of_day, is_weekend, distance_category
FROM looked_up
