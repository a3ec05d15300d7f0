WITH raw AS (SELECT NULL AS record_id, * FROM {{ flights_upsert }})
SELECT * FROM {{ summary_of_raw }}
