SELECT pnrhash, seg_seq_nbr, previous_dest AS arrived_at, orig_ap_cd AS resumed_at, km AS gap_km
FROM legs LEFT JOIN pair_km ON orig = previous_dest AND dest = orig_ap_cd
WHERE previous_dest <> orig_ap_cd
