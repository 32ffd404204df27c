SELECT (date_trunc('day', rec_ts AT TIME ZONE 'UTC') - to_days(days_back::INTEGER)) AT TIME ZONE 'UTC' AS window_start,
       count(*) AS n_rows,
       count(*) FILTER (segment_source <> 'master') AS missing_rows,
       count(*) FILTER (segment_source = 'none') AS unresolved_rows
FROM (SELECT rec_ts, segment_source, unnest(range(7)) AS days_back FROM measured_rows WHERE rec_ts IS NOT NULL)
GROUP BY ALL
