SELECT orig_ap_cd AS hub, previous_orig AS from_airport, destn_ap_cd AS to_airport,
       count(*) AS connections,
       count(*) FILTER (wait_days = 1) AS overnight,
       count(*) FILTER (previous_carrier = opt_aln_cd) AS same_carrier,
       count(*) / sum(count(*)) OVER (PARTITION BY orig_ap_cd) AS hub_share
FROM legs
WHERE connects AND previous_orig IS NOT NULL AND destn_ap_cd IS NOT NULL
GROUP BY orig_ap_cd, previous_orig, destn_ap_cd
