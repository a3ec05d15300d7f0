WITH raw AS (FROM flights)
SELECT * FROM {{ features_of_raw }}
