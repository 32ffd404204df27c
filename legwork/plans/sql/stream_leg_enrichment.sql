SELECT DISTINCT pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, opt_aln_cd, fl_dt, rec_ts, segment_distance, is_break
FROM measured_rows
