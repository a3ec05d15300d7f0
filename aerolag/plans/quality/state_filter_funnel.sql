WITH flagged AS (
    SELECT response_id, in_box AS inside, inside AND NOT on_ground AS flying,
        flying AND origin_country = 'United States' AS at_home, at_home AND stripped <> '' AS named
    FROM {{ state_vectors }}
), counted AS (
    SELECT response.*, count(flagged.response_id) AS vectors, count(*) FILTER (inside) AS in_box,
        count(*) FILTER (flying) AS airborne, count(*) FILTER (at_home) AS domestic,
        count(*) FILTER (named) AS kept
    FROM state_responses AS response
    LEFT JOIN flagged ON flagged.response_id = response.response_id
    GROUP BY ALL
)
SELECT response_id, fetched_at, CASE
    WHEN status IS NULL OR status >= 400 THEN 'failed_call'
    WHEN if(json_valid(payload), json_type(payload), '') <> 'OBJECT' THEN 'bad_payload'
    WHEN vectors = 0 THEN 'no_states'
    WHEN kept = 0 THEN 'none_kept'
    ELSE 'ok' END AS outcome,
    vectors, in_box, airborne, domestic, kept
FROM counted
