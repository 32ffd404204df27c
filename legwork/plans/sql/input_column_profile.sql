WITH profiled(table_name, column_name, cells) AS (
    SELECT 'pnr_segments', 'pnrhash', list(pnrhash) FROM pnr_segments
    UNION ALL SELECT 'pnr_segments', 'orig_ap_cd', list(orig_ap_cd) FROM pnr_segments
    UNION ALL SELECT 'pnr_segments', 'destn_ap_cd', list(destn_ap_cd) FROM pnr_segments
    UNION ALL SELECT 'pnr_segments', 'opt_aln_cd', list(opt_aln_cd) FROM pnr_segments
    UNION ALL SELECT 'pnr_segments', 'fl_dt', list(fl_dt) FROM pnr_segments
    UNION ALL SELECT 'distance_master', 'airport_origin_code', list(airport_origin_code) FROM distance_master
    UNION ALL SELECT 'distance_master', 'airport_destination_code', list(airport_destination_code) FROM distance_master
    UNION ALL SELECT 'location_master', 'ap_cd_val', list(ap_cd_val) FROM location_master
    UNION ALL SELECT 'location_master', 'latitude', list(latitude) FROM location_master
    UNION ALL SELECT 'location_master', 'longitude', list(longitude) FROM location_master
    UNION ALL SELECT 'backtrack_master', 'orig', list(orig) FROM backtrack_master
    UNION ALL SELECT 'backtrack_master', 'dest', list(dest) FROM backtrack_master
), frequencies AS (
    SELECT table_name, column_name, cell, count(*) AS n
    FROM (SELECT table_name, column_name, unnest(cells) AS cell FROM profiled)
    GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (replace(cell, ' ', '') = ''), 0)::BIGINT AS n_blank,
       count(cell) AS n_distinct,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_rows
FROM (SELECT table_name, column_name FROM profiled) LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY ALL
