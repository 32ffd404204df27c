SELECT 'pnr_segments' AS metric, count(*) AS n FROM pnr_segments
UNION ALL SELECT 'distance_master', count(*) FROM distance_master
UNION ALL SELECT 'location_master', count(*) FROM location_master
UNION ALL SELECT 'backtrack_master', count(*) FROM backtrack_master
UNION ALL SELECT 'missing_segment_distance', count(*) FROM measured_rows WHERE segment_source <> 'master'
UNION ALL SELECT 'missing_od_distance', count(*) FROM measured_rows WHERE od_source <> 'master'
UNION ALL SELECT 'unresolved_segment_distance', count(*) FROM measured_rows WHERE segment_distance IS NULL
UNION ALL SELECT 'unresolved_od_distance', count(*) FROM measured_rows WHERE od_distance IS NULL
UNION ALL SELECT 'output', count(*) FROM report
