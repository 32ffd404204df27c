SELECT pnrhash || '-' || fl_dt || '-' || seg_seq_nbr || '-' || opt_aln_cd AS id,
       count(*) AS n_rows,
       count(DISTINCT [orig_ap_cd, destn_ap_cd]) AS n_routes
FROM pnr_segments
WHERE id IS NOT NULL
GROUP BY id
HAVING n_rows > 1
