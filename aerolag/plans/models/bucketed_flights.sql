SELECT *,
    CASE WHEN scheduled_hour IN range(6, 10) THEN 'morning'
        WHEN scheduled_hour IN range(10, 15) THEN 'midday'
        WHEN scheduled_hour IN range(15, 20) THEN 'afternoon' ELSE 'evening' END AS time_of_day,
    if(day_of_week IN (6, 7), 1, 0) AS is_weekend,
    if(distance_miles < 500, 'short', if(distance_miles < 1500, 'medium', 'long'))
        AS distance_category
FROM {{ staging_of_raw }}
