WITH raw AS (FROM flights)
SELECT model_name, if(model_name = 'stg_flights', 'view', 'table') AS stored_as, row_count,
    delayed_flights
FROM {{ model_counts_of_raw }}
