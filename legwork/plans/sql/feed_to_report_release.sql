WITH fed AS (
    SELECT leg[1] AS pnrhash, try_cast(leg[2] AS INTEGER) AS seg_seq_nbr, nullif(leg[3], '') AS orig_ap_cd,
           nullif(leg[4], '') AS destn_ap_cd, nullif(leg[5], '') AS opt_aln_cd, nullif(leg[6], '') AS fl_dt
    FROM (
        SELECT string_split(if(ends_with(raw_line, chr(13)), left(raw_line, -1), raw_line), ',') AS leg
        FROM segment_feed
    )
    WHERE len(leg) = 6 AND leg[1] <> '' AND regexp_full_match(leg[2], '[0-9]{1,9}')
), merged AS (
    SELECT * EXCLUDE (change_id) FROM merged_rows
    UNION ALL
    FROM fed ANTI JOIN last_changes USING (pnrhash, seg_seq_nbr)
), known AS (
    SELECT ap_cd_val FROM location_master WHERE ap_cd_val <> ''
), faulty AS (
    SELECT pnrhash FROM merged
    WHERE (orig_ap_cd IN (FROM known) AND destn_ap_cd IN (FROM known) AND opt_aln_cd <> ''
           AND regexp_full_match(fl_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fl_dt >= '0001'
           AND try_cast(fl_dt AS DATE) IS NOT NULL) IS NOT TRUE
    UNION
    SELECT pnrhash FROM (SELECT DISTINCT * FROM merged) GROUP BY pnrhash, seg_seq_nbr HAVING count(*) > 1
), successor AS (
    WITH pnr_segments AS (
        SELECT *, NULL::TIMESTAMPTZ AS rec_ts, NULL::VARCHAR AS remarks FROM merged ANTI JOIN faulty USING (pnrhash)
    ), distance_master (airport_origin_code, airport_destination_code, distance_in_km) AS (
        SELECT orig, dest, km FROM revised
    )
    FROM ({shared_terms} FROM report)
)
SELECT run_no, coalesce(IssueAirlineCode, '?') AS carrier, count(*) AS n_rows, count(DISTINCT PNR) AS n_journeys,
       count(DISTINCT true_od) AS n_true_ods, sum(true_od_distance) AS true_od_km
FROM (SELECT unnest([1, 2]) AS run_no, * FROM report UNION ALL SELECT 3, * FROM successor)
GROUP BY ALL
