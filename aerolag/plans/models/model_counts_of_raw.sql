-- Counts the models of a relation named raw, which the enclosing statement defines.
SELECT unnest(['stg_flights', 'int_flight_features']) AS model_name,
    count(*) AS row_count, count(*) FILTER (is_delayed = 1) AS delayed_flights
FROM {{ staging_of_raw }}
UNION ALL
SELECT 'mart_delay_summary', count(*),
    CAST(coalesce(sum(delayed_flights) FILTER (dimension = 'month'), 0) AS BIGINT)
FROM {{ summary_of_raw }}
