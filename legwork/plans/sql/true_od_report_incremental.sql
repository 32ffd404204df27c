WITH pnr_segments AS (SELECT *, NULL::TIMESTAMPTZ AS rec_ts, NULL::VARCHAR AS remarks FROM merged_rows)
FROM ({shared_terms} FROM report)
