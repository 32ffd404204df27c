SELECT orig_ap_cd, destn_ap_cd, count(*) AS n_rows, published.km AS master_km, great_circles.km AS great_circle_km
FROM pnr_segments
LEFT JOIN published ON published.orig = orig_ap_cd AND published.dest = destn_ap_cd
LEFT JOIN great_circles ON great_circles.orig = orig_ap_cd AND great_circles.dest = destn_ap_cd
WHERE orig_ap_cd IS NOT NULL AND destn_ap_cd IS NOT NULL
GROUP BY ALL
