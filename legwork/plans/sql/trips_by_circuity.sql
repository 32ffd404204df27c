WITH RECURSIVE steps AS MATERIALIZED (FROM measured_legs),
direct AS MATERIALIZED (FROM pair_km),
walk AS (
    SELECT pnrhash, leg_no, 1 AS trip_no, seg_seq_nbr, orig_ap_cd AS trip_orig, destn_ap_cd AS reached, km AS trip_km
    FROM steps
    WHERE leg_no = 1
    UNION ALL
    SELECT pnrhash, leg_no, if(joins, trip_no, trip_no + 1), seg_seq_nbr, if(joins, trip_orig, orig_ap_cd),
           destn_ap_cd, if(joins, trip_km + km, km)
    FROM (
        SELECT steps.*, trip_no, trip_orig, trip_km,
               orig_ap_cd = reached AND destn_ap_cd <> trip_orig AND trip_km + steps.km <= 1.5 * direct.km AS joins
        FROM walk
        JOIN steps ON steps.pnrhash = walk.pnrhash AND steps.leg_no = walk.leg_no + 1
        LEFT JOIN direct ON orig = trip_orig AND dest = destn_ap_cd
    )
)
SELECT pnrhash, trip_no, min(seg_seq_nbr) AS first_seq, count(*) AS n_legs, trip_orig,
       last(reached ORDER BY leg_no) AS trip_dest
FROM walk
GROUP BY ALL
