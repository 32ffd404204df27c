SELECT * EXCLUDE (flight_day) FROM current_rows
