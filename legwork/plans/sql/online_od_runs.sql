WITH own_legs AS (
    SELECT *, lead(if(connects, opt_aln_cd, NULL)) OVER journey AS next_carrier,
           count(*) FILTER (NOT connects OR previous_carrier IS DISTINCT FROM 'EY') OVER journey AS run_no
    FROM legs
    WINDOW journey AS (PARTITION BY pnrhash ORDER BY leg_no)
    QUALIFY opt_aln_cd = 'EY'
), runs AS (
    SELECT pnrhash, min(seg_seq_nbr) AS first_seq, count(*) AS n_legs,
           first(orig_ap_cd ORDER BY leg_no) AS online_orig,
           last(destn_ap_cd ORDER BY leg_no) AS online_dest,
           first(if(connects, previous_carrier, NULL) ORDER BY leg_no) AS carrier_before,
           last(next_carrier ORDER BY leg_no) AS carrier_after
    FROM own_legs
    GROUP BY pnrhash, run_no
)
SELECT pnrhash, first_seq, n_legs, online_orig, online_dest, km AS online_km, carrier_before, carrier_after
FROM runs LEFT JOIN pair_km ON orig = online_orig AND dest = online_dest
