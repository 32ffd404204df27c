WITH routes AS (
    SELECT DISTINCT orig_ap_cd, destn_ap_cd, km
    FROM pnr_segments LEFT JOIN pair_km ON orig = orig_ap_cd AND dest = destn_ap_cd
), one_stop AS (
    SELECT a.orig_ap_cd AS od_orig, b.destn_ap_cd AS od_dest, a.destn_ap_cd AS via, a.km + b.km AS via_km
    FROM routes AS a JOIN routes AS b ON a.destn_ap_cd = b.orig_ap_cd AND a.km > 0 AND b.km > 0
)
SELECT od_orig, od_dest, journeys, km AS od_km, via, via_km
FROM markets
ANTI JOIN routes ON orig_ap_cd = od_orig AND destn_ap_cd = od_dest
LEFT JOIN one_stop USING (od_orig, od_dest)
LEFT JOIN pair_km ON orig = od_orig AND dest = od_dest
QUALIFY row_number() OVER (PARTITION BY od_orig, od_dest ORDER BY via_km, via) = 1
