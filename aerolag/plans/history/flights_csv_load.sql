SELECT * EXCLUDE (file_id, line_no), CAST(if(departure_delay >= 15, 1, 0) AS TINYINT) AS is_delayed
FROM {{ flight_records }}
