SELECT trips.*, km AS trip_km
FROM (
    SELECT pnrhash, trip_no::INTEGER AS trip_no, min(seg_seq_nbr) AS first_seq, count(*) AS n_legs,
           first(orig_ap_cd ORDER BY leg_no) AS trip_orig, last(destn_ap_cd ORDER BY leg_no) AS trip_dest
    FROM (SELECT *, count(*) FILTER (NOT connects) OVER (PARTITION BY pnrhash ORDER BY leg_no) AS trip_no FROM legs)
    GROUP BY ALL
) AS trips
LEFT JOIN pair_km ON orig = trip_orig AND dest = trip_dest
