WITH trusted AS (FROM {{ airport_number_crosswalk }} WHERE agreement >= 0.75), raw AS (
    SELECT tidy.* REPLACE (
        coalesce(leaving.airport_code, origin_airport) AS origin_airport,
        coalesce(reaching.airport_code, destination_airport) AS destination_airport)
    FROM {{ flights_with_tidy_codes }} AS tidy
    LEFT JOIN trusted AS leaving ON leaving.airport_number = origin_airport
    LEFT JOIN trusted AS reaching ON reaching.airport_number = destination_airport
)
SELECT * FROM {{ summary_of_raw }}
