-- The rank-sum form of the area under the ROC curve, with mean ranks for ties.
WITH scores AS (
    UNPIVOT (SELECT is_delayed, COLUMNS('_delay_rate$') FROM {{ int_flight_features }})
    ON COLUMNS('_delay_rate$') INTO NAME feature VALUE score
), ranked AS (
    SELECT *, (rank() OVER ordered + count(*) OVER ordered) / 2 AS mean_rank
    FROM scores
    WINDOW ordered AS (PARTITION BY feature ORDER BY score)
), features AS (
    SELECT unnest(['airline', 'origin', 'route', 'hour', 'month', 'dow']) || '_delay_rate' AS feature
)
SELECT feature, count(score) AS scored_flights, count(*) FILTER (is_delayed = 1) AS delayed_flights,
    (sum(mean_rank * is_delayed) - delayed_flights * (delayed_flights + 1) / 2)
        / nullif(delayed_flights * (scored_flights - delayed_flights), 0) AS auc
FROM features
LEFT JOIN ranked USING (feature)
GROUP BY feature
