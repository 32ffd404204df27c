SELECT pnrhash, seg_seq_nbr, orig_ap_cd, destn_ap_cd, segment_distance, running_km, journey_km
FROM measured_rows
