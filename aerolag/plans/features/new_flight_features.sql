WITH raw AS (SELECT [file_id, line_no] AS record_id, * FROM {{ flight_records }})
SELECT record_id[1] AS file_id, record_id[2] AS line_no, is_delayed,
    COLUMNS('_delay_rate$|_avg_|^route_total_flights$'), time_of_day, is_weekend, distance_category
FROM {{ features_of_raw }}
