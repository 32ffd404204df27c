SELECT pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, od_orig, od_dest,
       segment_distance, segment_source, od_distance, od_source
FROM measured_rows
