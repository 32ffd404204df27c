SELECT pnrhash, seg_seq_nbr,
       if(change_type = 'D', NULL, orig_ap_cd) AS orig_ap_cd,
       if(change_type = 'D', NULL, destn_ap_cd) AS destn_ap_cd,
       if(change_type = 'D', NULL, opt_aln_cd) AS opt_aln_cd,
       if(change_type = 'D', NULL, fl_dt) AS fl_dt,
       change_id, change_ts, change_type = 'D' AS deleted
FROM last_changes
