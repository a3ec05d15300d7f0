SELECT file_id, line_no, if(too_wide, 'too_many_fields', 'bad_number') AS reason,
    if(too_wide, NULL, bad_column) AS bad_column, raw_line
FROM {{ checked_flight_records }}
WHERE too_wide OR bad_column IS NOT NULL
