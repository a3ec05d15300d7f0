WITH raw AS (
    FROM flights
    UNION ALL BY NAME
    FROM {{ flight_records }}
), counts AS (
    SELECT feature, count(*) FILTER (NOT is_new) AS stored, count(*) FILTER (is_new) AS delivered
    FROM (
        SELECT record_id IS NULL AS is_new, CAST(COLUMNS([
            'airline_iata', 'origin_airport', 'destination_airport', 'scheduled_hour',
            'day_of_week', 'distance_category', 'is_delayed']) AS VARCHAR)
        FROM {{ bucketed_flights }}
    ) UNPIVOT (level FOR feature IN (COLUMNS(* EXCLUDE (is_new))))
    GROUP BY feature, level
), shares AS (
    SELECT *, (stored + 0.5::DOUBLE) / sum(stored + 0.5::DOUBLE) OVER levels AS expected,
        (delivered + 0.5::DOUBLE) / sum(delivered + 0.5::DOUBLE) OVER levels AS actual
    FROM counts
    WINDOW levels AS (PARTITION BY feature)
)
SELECT feature, sum(stored)::BIGINT AS history_flights, sum(delivered)::BIGINT AS delivered_flights,
    sum(if(stored = 0, delivered, 0))::BIGINT AS unseen_flights,
    CASE WHEN sum(stored) > 0 AND sum(delivered) > 0
        THEN sum((actual - expected) * ln(actual / expected)) END AS stability_index
FROM shares
GROUP BY feature
