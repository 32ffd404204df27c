WITH revised_pair_km AS (
    SELECT orig, dest, coalesce(revised.km, great_circles.km) AS km
    FROM revised FULL JOIN great_circles USING (orig, dest)
), rejudged AS (
    SELECT r.*, leg.km AS new_leg_km, od.km AS new_od_km,
           is_break_sum > 0 OR od.km > sum(leg.km) OVER (PARTITION BY pnrhash ORDER BY seg_seq_nbr) AS takes_od
    FROM judged_rows AS r
    LEFT JOIN revised_pair_km AS leg ON leg.orig = orig_ap_cd AND leg.dest = destn_ap_cd
    LEFT JOIN revised_pair_km AS od ON od.orig = od_orig AND od.dest = od_dest
)
SELECT pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd,
       true_od AS old_true_od,
       if(takes_od, online_od_itinerary, orig_ap_cd || '-' || destn_ap_cd) AS new_true_od,
       true_od_distance AS old_distance,
       if(takes_od, new_od_km, new_leg_km) AS new_distance
FROM rejudged
WHERE old_true_od IS DISTINCT FROM new_true_od
   OR (old_distance IS DISTINCT FROM new_distance AND coalesce(abs(old_distance - new_distance) > 0.001, true))
