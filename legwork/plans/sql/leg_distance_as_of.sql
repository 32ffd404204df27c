SELECT pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, fl_dt, revision_id,
       if(revision_id IS NULL, published.km, revision.km) AS published_km
FROM placed_rows
LEFT JOIN published ON published.orig = orig_ap_cd AND published.dest = destn_ap_cd
LEFT JOIN usable_revisions AS revision
    ON revision.orig = orig_ap_cd AND revision.dest = destn_ap_cd AND valid_from <= flight_day
QUALIFY row_number() OVER (PARTITION BY pnrhash, place ORDER BY valid_from DESC, revision_id DESC) = 1
