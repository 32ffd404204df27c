SELECT orig_ap_cd, destn_ap_cd,
       count(setback_km) AS judged_rows,
       count(*) FILTER (setback_km > 1) AS backtrack_rows,
       avg(setback_km) FILTER (setback_km > 1) AS mean_setback_km,
       EXISTS (FROM backtrack_master WHERE orig = orig_ap_cd AND dest = destn_ap_cd) AS listed
FROM (
    SELECT orig_ap_cd, destn_ap_cd, left_after.km - left_before.km AS setback_km
    FROM journey_rows
    LEFT JOIN great_circles AS left_before ON left_before.orig = orig_ap_cd AND left_before.dest = od_dest
    LEFT JOIN great_circles AS left_after ON left_after.orig = destn_ap_cd AND left_after.dest = od_dest
    WHERE od_orig <> od_dest
)
GROUP BY orig_ap_cd, destn_ap_cd
HAVING backtrack_rows > 0
