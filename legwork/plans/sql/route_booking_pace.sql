WITH versions AS (
    SELECT pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, fl_dt, present,
           (known_at AT TIME ZONE 'UTC')::DATE AS known_day,
           row_number() OVER (
               PARTITION BY pnrhash, seg_seq_nbr
               ORDER BY change_id IS NOT NULL, known_at NULLS FIRST, change_id, orig_ap_cd NULLS FIRST,
                        destn_ap_cd NULLS FIRST, opt_aln_cd NULLS FIRST, fl_dt NULLS FIRST) AS place
    FROM (
        SELECT *, rec_ts AS known_at, true AS present FROM pnr_segments
        UNION ALL BY NAME
        SELECT *, change_ts AS known_at, change_type <> 'D' AS present
        FROM segment_changes WHERE change_type IN ('I', 'U', 'D')
    )
), looks AS (
    SELECT *, unnest([0, 7, 14, 30, 60, 90, 180]) AS days_before
    FROM (
        SELECT DISTINCT pnrhash, seg_seq_nbr, fl_dt AS flight, try_cast(fl_dt AS DATE) AS flight_day
        FROM versions
        WHERE regexp_full_match(fl_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fl_dt >= '0001' AND flight_day IS NOT NULL
    )
), seen AS (
    FROM looks JOIN versions USING (pnrhash, seg_seq_nbr)
    WHERE known_day IS NULL OR known_day <= flight_day - days_before
    QUALIFY place = max(place) OVER (PARTITION BY pnrhash, seg_seq_nbr, flight, days_before)
), last_versions AS (
    FROM versions QUALIFY place = max(place) OVER (PARTITION BY pnrhash, seg_seq_nbr)
)
SELECT orig_ap_cd, destn_ap_cd, left(flight, 7) AS flight_month, days_before,
       count(*) AS legs_held, count(*) FILTER (last_versions.present) AS legs_kept
FROM seen LEFT JOIN last_versions USING (pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, fl_dt)
WHERE seen.present AND fl_dt = flight AND orig_ap_cd IS NOT NULL AND destn_ap_cd IS NOT NULL
GROUP BY ALL
