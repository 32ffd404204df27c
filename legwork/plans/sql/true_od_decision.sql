SELECT pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, od_distance, running_km, is_break_sum,
       use_od, true_orig, true_dest, true_od_distance
FROM judged_rows
