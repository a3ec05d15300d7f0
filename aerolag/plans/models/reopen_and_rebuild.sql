WITH original AS (WITH raw AS (FROM flights) FROM {{ model_counts_of_raw }}),
merged AS (
    WITH raw AS MATERIALIZED (SELECT NULL AS record_id, * FROM {{ flights_upsert }})
    FROM {{ model_counts_of_raw }}
)
SELECT 'opened' AS phase, * FROM original
UNION ALL SELECT 'merged', * FROM original WHERE model_name != 'stg_flights'
UNION ALL SELECT 'merged', * FROM merged WHERE model_name = 'stg_flights'
UNION ALL SELECT 'rebuilt', * FROM merged
