WITH known AS (
    SELECT ap_cd_val FROM location_master WHERE ap_cd_val IS NOT NULL UNION SELECT ''
), conflicts AS (
    SELECT pnrhash, seg_seq_nbr, true AS conflicting
    FROM (SELECT DISTINCT pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, opt_aln_cd, fl_dt FROM pnr_segments)
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT pnrhash,
       count(*) AS n_rows,
       count(*) FILTER ('' IN (coalesce(orig_ap_cd, ''), coalesce(destn_ap_cd, ''), coalesce(opt_aln_cd, '')))
           AS missing_codes,
       count(*) FILTER (flight_day IS NULL) AS bad_dates,
       count(*) FILTER (orig_ap_cd NOT IN (FROM known) OR destn_ap_cd NOT IN (FROM known)) AS unknown_airports,
       count(DISTINCT seg_seq_nbr) FILTER (conflicting) AS conflicting_numbers,
       missing_codes + bad_dates + unknown_airports + conflicting_numbers > 0 AS quarantined
FROM dated_rows LEFT JOIN conflicts USING (pnrhash, seg_seq_nbr)
GROUP BY pnrhash
