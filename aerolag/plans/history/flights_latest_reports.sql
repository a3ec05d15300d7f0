SELECT report.*, greatest(count(twin.record_id), 1) AS report_count
FROM flights AS report
LEFT JOIN flights AS twin
    ON twin.year = report.year AND twin.month = report.month AND twin.day = report.day
    AND twin.flight_number = report.flight_number
    AND trim(twin.airline, ' ') = trim(report.airline, ' ')
    AND trim(twin.origin_airport, ' ') = trim(report.origin_airport, ' ')
GROUP BY ALL
HAVING coalesce(max(twin.record_id), report.record_id) = report.record_id
