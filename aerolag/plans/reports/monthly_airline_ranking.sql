WITH ranked AS (
    SELECT year, month, airline_iata, count(*) AS total_flights, avg(is_delayed) AS delay_rate,
        CAST(rank() OVER (PARTITION BY year, month ORDER BY avg(is_delayed) DESC) AS INTEGER)
            AS delay_rank
    FROM {{ stg_flights }}
    WHERE airline_iata IS NOT NULL
    GROUP BY year, month, airline_iata
)
SELECT this.*, earlier.delay_rate AS previous_delay_rate, earlier.delay_rank AS previous_delay_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier ON earlier.airline_iata = this.airline_iata
    AND earlier.year * 12 + earlier.month + 1 = this.year * 12 + this.month
