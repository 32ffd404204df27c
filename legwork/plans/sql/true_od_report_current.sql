WITH pnr_segments AS (SELECT * EXCLUDE (flight_day, n_rows) FROM current_rows)
FROM ({shared_terms} FROM report)
