WITH tidy AS ({{ flights_with_tidy_codes }}), uses AS (
    SELECT airline, flight_number, 'origin' AS side, origin_airport AS code FROM tidy
    UNION ALL
    SELECT airline, flight_number, 'destination', destination_airport FROM tidy
), usual AS (
    SELECT airline, flight_number, side, code AS candidate
    FROM uses
    WHERE code NOT SIMILAR TO '[0-9]{5}'
    GROUP BY airline, flight_number, side, code
    QUALIFY row_number() OVER (
        PARTITION BY airline, flight_number, side ORDER BY count(*) DESC, code) = 1
), tallies AS (
    SELECT code, candidate, count(*) AS used, count(candidate) AS voted
    FROM uses LEFT JOIN usual USING (airline, flight_number, side)
    WHERE code SIMILAR TO '[0-9]{5}'
    GROUP BY ALL
)
SELECT code AS airport_number, first(candidate ORDER BY voted DESC, candidate) AS airport_code,
    sum(used)::BIGINT AS uses, sum(voted)::BIGINT AS votes,
    max(voted) / nullif(sum(voted), 0) AS agreement
FROM tallies
GROUP BY code
