SELECT pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, od_orig, od_dest, is_break_sum,
       leg.distance_in_km AS segment_distance, od.distance_in_km AS od_distance
FROM (
    SELECT *, count(orig) OVER (PARTITION BY pnrhash) AS is_break_sum
    FROM journey_rows LEFT JOIN backtrack_master ON orig = orig_ap_cd AND dest = destn_ap_cd
)
LEFT JOIN distance_master AS leg
    ON leg.airport_origin_code = orig_ap_cd AND leg.airport_destination_code = destn_ap_cd
LEFT JOIN distance_master AS od
    ON od.airport_origin_code = od_orig AND od.airport_destination_code = od_dest
