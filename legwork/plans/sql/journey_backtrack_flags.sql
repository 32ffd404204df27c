SELECT pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, is_break, is_break_sum FROM measured_rows
